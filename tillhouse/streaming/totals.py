"""Running sums and exact distinct counts per group. Spark does not support distinct aggregations on streams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import null_safe_join


@dataclass(frozen=True)
class RunningTotals:
    """Maintains the ``totals`` aggregates and a distinct count of each string column in ``distinct``, grouped by ``keys``.

    The streaming state has one row per group for the totals and one row per group and distinct value. A
    micro-batch updates only the affected rows, and a value is counted in the batch that first creates its row.
    Using a single aggregation allows partial aggregation before the shuffle, so hot keys or values do not cause skew.
    """

    keys: Sequence[str]
    totals: Mapping[str, Column]
    distinct: Mapping[str, str]

    def state(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream into state rows, to be written in update output mode."""
        slot_structs = [struct(lit("").alias("slot"), lit("").alias("value"))]
        slot_structs += [
            struct(lit(name).alias("slot"), col(source_col).alias("value"))
            for name, source_col in self.distinct.items()
        ]
        # In a stream, current_timestamp() is the micro-batch timestamp, which is checkpointed and stable on replay.
        exploded_df = stream_df.select(
            "*", inline(array(*slot_structs)), current_timestamp().alias("batch_time")
        )
        return (
            exploded_df.filter(col("value").isNotNull())
            .groupBy(*self.keys, "slot", "value")
            .agg(
                *(agg_expr.alias(name) for name, agg_expr in self.totals.items()),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the cumulative totals and distinct count increments for each group in a micro-batch of state rows."""
        slot = col("slot")
        return batch_df.groupBy(*self.keys).agg(
            *(F.max(when(slot == "", col(name))).alias(name) for name in self.totals),
            *(
                count_if((slot == name) & col("is_new")).alias(name)
                for name in self.distinct
            ),
        )

    def merge(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the changes into the existing rows and return the keys, totals and distinct counts of all groups."""
        measures = [*self.totals, *self.distinct]
        old, new = col("old"), col("new")
        joined_df = null_safe_join(
            existing_df.select(*self.keys, struct(*measures).alias("old")),
            changes_df.select(*self.keys, struct(*measures).alias("new")),
            self.keys,
            "full",
        )
        return joined_df.select(
            *self.keys,
            *(coalesce(new, old)[name].alias(name) for name in self.totals),
            *(
                (zeroifnull(old[name]) + zeroifnull(new[name])).alias(name)
                for name in self.distinct
            ),
        )
