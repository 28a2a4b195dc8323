"""The sales fact table partitioned by month, so that each month can be read or rebuilt independently."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    last_day,
    lit,
    try_divide,
)

from tillhouse.defaults import LAST_CLOSED_MONTH
from tillhouse.functions.measures import money_sum, month_start
from tillhouse.models.registry import read_star, evaluate_star_view
from tillhouse.models.star import DIMENSION_KEYS, StarSchema
from tillhouse.operators.groups import scaled_shuffle_partitions
from tillhouse.operators.joins import fits_broadcast
from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored import UNDATED_PARTITION, partition_by_month
from tillhouse.sources.warehouse import Warehouse

MONTHLY_FACT_TABLE = "mart.fact_sales_by_month"

# Each task writes only a few months, but may receive an entire month if the sales are ordered by date. Keeping one
# writer open per month avoids buffering and sorting the rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Coalescing files and shuffle partitions by compressed size would make one task hold millions of transaction ids.
_NO_COALESCE_CONF = {
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Splits each fact row into a measures row and a transaction id row. A month's measures are then pre-aggregated to
# one row per task, instead of being shuffled with every transaction id for the distinct count.
_STACK_MEASURES_AND_RECEIPT_SQL = """
stack(2, 1,    transaction_date, gross_sales, quantity, NULL,
         NULL, NULL,             NULL,        NULL,     transaction_id)
AS (line, transaction_date, gross_sales, quantity, transaction_id)
"""


def _rebalance_by_month(lines_df: DataFrame) -> DataFrame:
    """Rebalance by month, so that a small month goes to one task and a large month is split across several."""
    return (
        lines_df.select(month_start().alias("month"), "*")
        .hint("rebalance", "month")
        .drop("month")
    )


def _build_rebalanced_fact(star: StarSchema) -> DataFrame:
    """Build the fact rows, already partitioned for writing.

    To reduce shuffle size, columns that a task can compute locally are added after the last shuffle: the unit price,
    and the attributes of dimensions within the broadcast threshold.
    """
    fact_columns = evaluate_star_view("fact_sales", star).columns
    dimensions = {key: star.dimension(key) for key in DIMENSION_KEYS}
    pruned_dims = {
        key: dim_df.select([name for name in dim_df.columns if name in fact_columns])
        for key, dim_df in dimensions.items()
    }
    broadcast_dims = {
        key: broadcast(dim_df)
        for key, dim_df in pruned_dims.items()
        if fits_broadcast(dim_df)
    }
    if len(broadcast_dims) == len(pruned_dims):
        sales_df = _rebalance_by_month(
            evaluate_star_view("stg_sales_transaction", star)
        )
        return evaluate_star_view(
            "fact_sales", StarSchema(sales_df, *broadcast_dims.values())
        )

    large_dims_star = StarSchema(
        star.sales,
        *(
            dim_df.limit(0) if key in broadcast_dims else dim_df
            for key, dim_df in pruned_dims.items()
        )
    )
    fact_df = _rebalance_by_month(evaluate_star_view("fact_sales", large_dims_star))
    for key, dim_df in broadcast_dims.items():
        fact_df = fact_df.drop(*dim_df.drop(key).columns).join(dim_df, key, "left")
    return fact_df.withColumn(
        "unit_price", try_divide(col("gross_sales").cast("double"), "quantity")
    ).select(fact_columns)


def _write_partitions(
    warehouse: Warehouse, star: StarSchema, partition_values: list[str] | None
) -> DataFrame:
    partitioning = replace(partition_by_month("transaction_date"), rebalanced=True)
    with scaled_shuffle_partitions(
        star.customers, star.products, star.stores
    ), overridden(warehouse.spark, _UNSORTED_WRITE_CONF):
        return warehouse.replace_partitions(
            MONTHLY_FACT_TABLE,
            _build_rebalanced_fact(star),
            partitioning,
            partition_values,
        )


def write_monthly_fact(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Overwrite all month partitions. A filter such as ``month = '2025-06-01'`` then scans only one partition."""
    return _write_partitions(warehouse, star, None)


def rebuild_month(
    warehouse: Warehouse, star: StarSchema, month: date | None
) -> DataFrame:
    """Overwrite one month's partition, or the undated partition if ``month`` is None, leaving the others untouched."""
    transaction_date = col("transaction_date")
    if month is None:
        return _write_partitions(
            warehouse,
            replace(star, sales=star.sales.filter(transaction_date.isNull())),
            [UNDATED_PARTITION],
        )
    first_day = month.replace(day=1)
    is_in_month = transaction_date.between(first_day, last_day(lit(first_day)))
    return _write_partitions(
        warehouse,
        replace(star, sales=star.sales.filter(is_in_month)),
        [first_day.isoformat()],
    )


def summarize_months(fact_df: DataFrame) -> DataFrame:
    """Compute control totals for each month of the fact table."""
    stacked_df = fact_df.select(
        month_start().alias("month"), expr(_STACK_MEASURES_AND_RECEIPT_SQL)
    )
    return stacked_df.groupBy("month").agg(
        count("line").alias("row_count"),
        count_distinct("transaction_id").alias("transactions"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        money_sum("gross_sales").alias("total_sales"),
        F.sum("quantity").alias("total_qty"),
    )


def fact_sales_by_month(
    spark: SparkSession,
    data_dir: str,
    month: date | None = LAST_CLOSED_MONTH,
    location: str | None = None,
) -> DataFrame:
    """Create the partitioned fact table if it does not exist, rebuild one month, and summarize the stored data.

    The table is ``mart.fact_sales_by_month``. Returns one row of control totals per month, plus one for the
    undated rows. Pass ``month=None`` to rebuild the undated partition.
    """
    warehouse = Warehouse(spark, location)
    star = read_star(spark, data_dir)
    if not warehouse.storage(MONTHLY_FACT_TABLE).exists():
        write_monthly_fact(warehouse, star)
    fact_df = rebuild_month(warehouse, star, month)
    with scaled_shuffle_partitions(fact_df), overridden(spark, _NO_COALESCE_CONF):
        return materialize(summarize_months(fact_df))
