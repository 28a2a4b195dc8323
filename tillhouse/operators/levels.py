"""Grouping sets with a ``level`` label, since nulls alone cannot distinguish subtotals from null keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each named grouping set in ``levels``. Grouping columns outside a row's level are null."""
    group_cols = list(
        dict.fromkeys(name for level_cols in levels.values() for name in level_cols)
    )
    level_structs = [
        struct(
            lit(level).alias("level"),
            *(when(lit(c in level_cols), col(c)).alias(c) for c in group_cols)
        )
        for level, level_cols in levels.items()
    ]
    value_cols = [name for name in df.columns if name not in group_cols]
    return (
        df.select(inline(array(*level_structs)), *value_cols)
        .groupBy("level", *group_cols)
        .agg(*measures)
    )
