"""Monthly dashboard metrics from fixed-size sketches, regardless of the number of orders or products per month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from tillhouse.functions.measures import money_sum, month_start
from tillhouse.reports.lines import filter_purchases
from tillhouse.reports.orders import PERCENTILES
from tillhouse.sources.tables import read_sales


def estimate_order_value_quantiles(
    sales_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the monthly order count and approximate order value percentiles, accurate to within ``rank_error``."""
    orders_df = (
        filter_purchases(sales_df, "transaction_id", "transaction_date", "total_price")
        .groupBy(month_start().alias("month"), "transaction_id")
        .agg(money_sum("amount").alias("value"))
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], int(1 / rank_error)
    )
    return orders_df.groupBy("month").agg(
        count("*").alias("order_count"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def estimate_frequent_products(
    sales_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find monthly heavy hitters: all products with at least ``min_share`` of line items, and none below 80% of that.

    A Misra-Gries sketch with k counters has an error of at most 3.5 / k of all line items. It is sized for an error
    of ``min_share / 10``, and the reporting threshold is lowered by the same amount to avoid false negatives.
    """
    max_error = min_share / 10
    threshold = min_share - max_error
    num_counters = int(3.5 / max_error)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(int(2 / min_share)), lit(num_counters)
    )
    return (
        filter_purchases(sales_df, "product_id", "transaction_date")
        .groupBy(month_start().alias("month"))
        .agg(top_products.alias("leaders"), count("*").alias("month_lines"))
        .select(
            "month",
            inline("leaders").alias("product_id", "approx_lines"),
            "month_lines",
        )
        .filter(col("approx_lines") >= threshold * col("month_lines"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month.

    An order is the purchases of one transaction ID within a month. Each estimate is an actual order value, with
    a rank error of at most 0.05% of the month's orders.
    """
    return estimate_order_value_quantiles(read_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequently sold products without computing an exact count for every product.

    Includes every product with at least 0.5% of a month's purchase line items, and none with less than 0.4%.
    """
    return estimate_frequent_products(read_sales(spark, data_dir))
