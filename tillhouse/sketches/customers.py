"""Approximate distinct customer counts using sketches, which are mergeable whereas distinct counts are not additive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillhouse.functions.measures import month_start
from tillhouse.operators.levels import aggregate_levels
from tillhouse.operators.tiles import tiled_self_join
from tillhouse.reports.lines import filter_not_null
from tillhouse.schemas import WALK_IN_CUSTOMER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales
from tillhouse.sources.warehouse import Warehouse

SUMMARY_TABLE = "analytics.store_month_customers"
LEVELS = {
    "store_month": ("store_id", "month"),
    "store": ("store_id",),
    "month": ("month",),
    "all": (),
}

# HyperLogLog with 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Theta sketches with 2^13 nominal entries: at most 64 KiB, with a standard error of 1.1%.
THETA_LG_NOM_ENTRIES = 13
_STORES_PER_BLOCK = 32


def _customer_hash() -> Column:
    """Hash the customer ID, because sketches ignore empty strings but an empty ID is a valid customer."""
    return xxhash64("customer_id")


def summarize_store_months(sales_df: DataFrame) -> DataFrame:
    """Compute the line item count and an HLL sketch of customers per store and month."""
    return (
        filter_not_null(sales_df, "customer_id", "store_id", "transaction_date")
        .groupBy("store_id", month_start().alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(_customer_hash(), HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_customers(summaries_df: DataFrame) -> DataFrame:
    """Roll up line counts and estimated customers to all :data:`LEVELS`. Pre-filter the summaries for other slices."""
    return aggregate_levels(
        summaries_df,
        LEVELS,
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def estimate_store_overlaps(sales_df: DataFrame) -> DataFrame:
    """Estimate the size of the customer intersection and union for each pair of stores.

    Sales are scanned once to build a Theta sketch per store. Only the sketches are self-joined, one pair per output row.
    """
    sketches_df = materialize(
        filter_not_null(sales_df, "store_id")
        .filter(col("customer_id") != WALK_IN_CUSTOMER)
        .groupBy("store_id")
        .agg(
            theta_sketch_agg(_customer_hash(), THETA_LG_NOM_ENTRIES).alias("customers")
        )
    )
    num_blocks = lit(sketches_df.count() // _STORES_PER_BLOCK + 1)
    return tiled_self_join(sketches_df, "store_id", num_blocks).select(
        col("a.store_id").alias("store_a"),
        col("b.store_id").alias("store_b"),
        theta_sketch_estimate(theta_intersection("a.customers", "b.customers")).alias(
            "approx_shared"
        ),
        theta_sketch_estimate(
            theta_union("a.customers", "b.customers", THETA_LG_NOM_ENTRIES)
        ).alias("approx_either"),
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write an HLL sketch per store and month, and estimate unique customers from the stored sketches.

    ``level`` is ``store_month``, ``store``, ``month`` or ``all``. Line counts are exact, and the estimates have
    a standard error of under 1%.
    """
    summaries_df = summarize_store_months(read_sales(spark, data_dir))
    return estimate_customers(
        Warehouse(spark, location).replace_table(SUMMARY_TABLE, summaries_df)
    )


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer overlap between stores.

    Returns one row per store pair, with the number of customers who shop at both and at either. The walk-in
    customer is excluded.
    """
    return estimate_store_overlaps(read_sales(spark, data_dir))
