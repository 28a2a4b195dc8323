"""Running sums and exact quantiles over groups too large for a single task.

A window function sorts each window partition in one task. Here the rows are range-partitioned
instead, each range is summed independently, and only one subtotal per range is sorted across the group.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct, when

from tillhouse.sources.scratch import materialize


def running_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    amounts: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<amount>_so_far``, the inclusive running sum, and ``<amount>_in_all``, the group total.

    Sums are computed per group of the ``within`` columns, with null treated as a regular group value.
    ``order`` must have no ties within a group, and ``amounts`` must not contain nulls.
    """
    # Materialize because the range boundaries come from sampling and must not change between reads.
    partitioned_df = materialize(
        rows.repartitionByRange(*within, *order).withColumns(
            {
                "_slice": spark_partition_id(),
                "_group": struct(*within) if within else lit(0),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "_group",
            "_slice",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_all")
                for name in amounts
            ),
        )
    )
    slice_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_cols = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in amounts
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(sum_cols)
        .drop("_group", "_slice")
    )


def quantile(value_col: str, count_col: str, probability: Fraction) -> Column:
    """Return an aggregate for the smallest value whose cumulative share of the group is at least ``probability``.

    Expects one row per distinct value with its frequency in ``count_col``, after :func:`running_sums`
    has been applied in ``value_col`` order.
    """
    meets_threshold = (
        col(f"{count_col}_so_far") * probability.denominator
        >= col(f"{count_col}_in_all") * probability.numerator
    )
    return F.min(when(meets_threshold, col(value_col)))
