"""Join helpers for broadcasting small tables and handling key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, when

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# On-disk size. The same rows take about ten times as much space in a hash table.
_HASHED_BYTES_PER_TASK = 16 << 20


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def suits_hash_join(table: DataFrame) -> bool:
    """Return whether ``table`` is too large to broadcast, but each shuffle partition safely fits in memory."""
    max_bytes = _HASHED_BYTES_PER_TASK * get_shuffle_partitions(table.sparkSession)
    return not fits_broadcast(table) and _estimate_size_bytes(table) <= max_bytes


def with_hash_join_hint(table: DataFrame) -> DataFrame:
    """Hint a materialized ``table`` as the build side of a shuffle hash join with a much larger table, if suitable.

    Above the broadcast threshold, Spark defaults to a sort-merge join. Tables too large to hash keep that default.
    """
    return table.hint("shuffle_hash") if suits_hash_join(table) else table


def with_known_size(table: DataFrame) -> DataFrame:
    """Materialize ``table`` to give the planner its actual size, unless it is already estimated to be broadcastable.

    Spark estimates the output of a filter or aggregate at about the size of its input, so it may shuffle
    the other side of a join before discovering that this was unnecessary. With accurate statistics, the
    table is broadcast if it is within the threshold and shuffled otherwise.
    """
    return table if fits_broadcast(table) else materialize(table)


def is_small(table: DataFrame) -> bool:
    """Return whether ``table`` is within the broadcast threshold, materializing it if the estimate is too high."""
    return fits_broadcast(table) or fits_broadcast(materialize(table))


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    AQE splits a skewed partition only if both sides are shuffled specifically for this join. It silently
    skips the optimization when ``table`` was just grouped by the join key, or the result is grouped by it next.
    Joining on derived probe columns avoids both cases. Null keys never match.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    probe_cols = {f"_probe_{key}": when(col(key).isNotNull(), col(key)) for key in keys}
    joined = rows.withColumns(probe_cols).join(
        table.withColumns(probe_cols).drop(*keys), list(probe_cols), how
    )
    return joined.drop(*probe_cols)


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner", salts: int = 64
) -> DataFrame:
    """Join like :func:`lookup`, using salting for stateful streaming queries, which run without AQE.

    A table too large to broadcast is replicated once per salt, spreading a hot key over up to ``salts`` tasks.
    """
    if fits_broadcast(table):
        return rows.join(table, key, how)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping ``keys``, treating nulls as equal."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", struct(*keys)).drop(*keys)

    joined = pack_keys(left).join(pack_keys(right), "_group", how)
    return joined.select("_group.*", *joined.drop("_group").columns)
