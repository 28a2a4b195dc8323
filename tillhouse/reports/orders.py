"""Reports on orders and returns."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, last, when

from tillhouse.functions.measures import money_sum, safe_divide
from tillhouse.operators.joins import lookup, with_known_size
from tillhouse.operators.ordered import quantile, running_sums
from tillhouse.reports.lines import filter_not_null, filter_purchases
from tillhouse.sources.tables import read_sales

PERCENTILES = (50, 90, 99)


def compute_order_value_distribution(sales: DataFrame) -> DataFrame:
    """Compute order count, mean lines per order, mean order value and exact order value percentiles per store."""
    value_counts = (
        filter_purchases(sales, "transaction_id", "total_price")
        .groupBy("store_id", "transaction_id")
        .agg(money_sum("amount").alias("value"), count("*").alias("lines"))
        .groupBy("store_id", "value")
        .agg(count("*").alias("orders"), F.sum("lines").alias("lines"))
    )
    order_count = F.sum("orders")
    return (
        running_sums(
            value_counts, order=["value"], amounts=["orders"], within=["store_id"]
        )
        .groupBy("store_id")
        .agg(
            order_count.alias("order_count"),
            safe_divide(F.sum("lines"), order_count).alias("avg_lines"),
            safe_divide(F.sum(col("value") * col("orders")), order_count).alias(
                "avg_value"
            ),
            *(
                quantile("value", "orders", Fraction(percent, 100)).alias(f"p{percent}")
                for percent in PERCENTILES
            ),
            F.max("value").alias("max_value"),
        )
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each day's returns of a product to the customer's latest purchase of it on or before that day.

    Only the few customer-product pairs that have a return are processed. Each window partition holds one row
    per day for a single pair, so its size is bounded by the date range.
    """
    quantity = col("quantity")
    keys = ["customer_id", "product_id"]
    lines = filter_not_null(sales, *keys, "transaction_date").filter(quantity != 0)
    returned_keys = with_known_size(lines.filter(quantity < 0).select(*keys).distinct())
    daily_quantities = (
        lookup(lines, returned_keys, keys, "left_semi")
        .groupBy(*keys, col("transaction_date").alias("day"))
        .agg(
            (-F.sum(when(quantity < 0, quantity))).alias("returned_qty"),
            F.sum(when(quantity > 0, quantity)).alias("bought"),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    with_last_purchase = daily_quantities.select(
        *keys,
        col("day").alias("return_date"),
        "returned_qty",
        F.max(when(col("bought").isNotNull(), col("day")))
        .over(running_window)
        .alias("purchase_date"),
        last("bought", ignorenulls=True).over(running_window).alias("purchased_qty"),
    )
    status = (
        when(col("purchase_date").isNull(), "no_purchase")
        .when(col("returned_qty") > col("purchased_qty"), "excess")
        .otherwise("matched")
    )
    days_to_return = datediff("return_date", "purchase_date")
    return filter_not_null(with_last_purchase, "returned_qty").withColumns(
        {"days_to_return": days_to_return, "status": status}
    )


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order values for each store.

    Returns one row per store id. An order consists of a transaction's purchase lines in that store. Percentiles
    are exact and not interpolated, so each is the value of an actual order.
    """
    return compute_order_value_distribution(read_sales(spark, data_dir))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to a purchase, and flag unmatched or excess returns.

    Returns one row per customer, product and return date, compared with the latest purchase day up to that date.
    ``status`` is ``matched``, ``excess`` if more units were returned than purchased, or ``no_purchase``.
    """
    return match_returns(read_sales(spark, data_dir))
