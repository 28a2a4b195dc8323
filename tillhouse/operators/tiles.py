"""Self-joins split into tiles of bounded size, so that no task has to hold or pair an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, when


def tiled_self_join(
    df: DataFrame, key: str, num_blocks: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of rows ``within`` a group once, as structs ``a`` and ``b``; ``a`` has the smaller ``key``.

    Each group is hashed into ``num_blocks`` blocks, and each pair of blocks is equi-joined as a separate
    tile. The output is quadratic in the group size, so pass only the rows that need to be paired.
    """
    block = col("block")
    join_keys = [*within, "low", "high"]
    blocked_df = df.select(
        *within,
        struct(*df.drop(*within).columns).alias("row"),
        pmod(F.hash(key), num_blocks).alias("block"),
        num_blocks.alias("blocks"),
    )
    high_blocks = explode(sequence(block, col("blocks") - 1))
    low_blocks = explode(sequence(lit(0), block))
    left_df = blocked_df.select(
        *within, block.alias("low"), high_blocks.alias("high"), col("row").alias("x")
    )
    right_df = blocked_df.select(
        *within, low_blocks.alias("low"), block.alias("high"), col("row").alias("y")
    )

    x, y = col("x"), col("y")
    is_ordered = x[key] < y[key]
    # Force a sort-merge join: Spark cannot estimate the row count after explode and might broadcast a large side.
    pairs_df = left_df.join(right_df.hint("merge"), join_keys).filter(
        (col("low") < col("high")) | is_ordered
    )
    return pairs_df.select(
        when(is_ordered, x).otherwise(y).alias("a"),
        when(is_ordered, y).otherwise(x).alias("b"),
    )
