"""Store reports: daily top stores, geographic rollups, sales anomalies and sales gaps.

All window functions here run on store-day rows, partitioned by store or date, never on individual line items.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    row_number,
    weekday,
    when,
)

from tillhouse.functions.measures import money_sum, safe_divide
from tillhouse.models.analytics import STORE_DAY_COLUMNS, store_ranking
from tillhouse.models.registry import read_star
from tillhouse.models.star import (
    CUSTOMER,
    PRODUCT,
    STORE,
    StarSchema,
    fact_totals,
    join_multiplicity,
)
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.operators.levels import aggregate_levels
from tillhouse.reports.lines import filter_gross_lines, filter_not_null
from tillhouse.session import repartition_by_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales

GEOGRAPHY_LEVELS = {
    "store": ("store_region", "store_city", "store_id"),
    "city": ("store_region", "store_city"),
    "region": ("store_region",),
    "chain": (),
}


def find_top_stores(ranking_df: DataFrame, places: int = 3) -> DataFrame:
    """Return stores ranked ``places`` or better each day, with their share of daily sales and previous-day rank."""
    store_window = Window.partitionBy("store_id", "store_name", "store_city").orderBy(
        "date"
    )
    has_previous_day = datediff("date", lag("date").over(store_window)) == 1
    enriched_df = filter_not_null(ranking_df, "date").select(
        *STORE_DAY_COLUMNS,
        "total_sales",
        "sales_rank_in_day",
        safe_divide(
            "total_sales", F.sum("total_sales").over(Window.partitionBy("date"))
        ).alias("share_of_day"),
        when(has_previous_day, lag("sales_rank_in_day").over(store_window)).alias(
            "previous_rank"
        ),
    )
    return enriched_df.filter(col("sales_rank_in_day") <= places)


def sales_by_place(star: StarSchema) -> DataFrame:
    """Roll up sales, units, transactions and customers by store, city, region and chain.

    Line items are first reduced to distinct customers and transactions per store. Each ID then has at most one
    row per store, so the data can be partitioned by ID and the rows expanded for the four levels are never shuffled.
    """
    geography_df = star.listings(STORE, "store_region", "store_city")
    customers_df = repartition_by_keys(
        star.lines(CUSTOMER, PRODUCT).groupBy(STORE, CUSTOMER).agg(*fact_totals()),
        CUSTOMER,
    )
    transactions_df = repartition_by_keys(
        star.sales.select(STORE, "transaction_id").distinct(), "transaction_id"
    )
    totals_df = aggregate_levels(
        lookup(customers_df, geography_df, STORE, "left"),
        GEOGRAPHY_LEVELS,
        money_sum(col("total_sales") * join_multiplicity()).alias("total_sales"),
        F.sum(col("total_qty") * join_multiplicity()).alias("total_qty"),
        count_distinct(CUSTOMER).alias("unique_customers"),
    )
    transaction_counts_df = aggregate_levels(
        lookup(transactions_df, geography_df, STORE, "left"),
        GEOGRAPHY_LEVELS,
        count_distinct("transaction_id").alias("transactions"),
    )
    join_keys = ["level", *GEOGRAPHY_LEVELS["store"]]
    measures = ["total_sales", "total_qty", "transactions", "unique_customers"]
    return null_safe_join(totals_df, transaction_counts_df, join_keys).select(
        *join_keys, *measures
    )


def _with_median(
    df: DataFrame, output_col: str, value: Column, peer_window: WindowSpec
) -> DataFrame:
    """Add the median of ``value`` as a decimal. Spark's built-in returns a double, which cannot be compared exactly."""
    midpoint_offset = (
        2 * row_number().over(peer_window.orderBy(value)) - col("peer_count") - 1
    )
    middle_values_df = df.withColumn(
        output_col, when(F.abs(midpoint_offset) <= 1, value)
    )
    return middle_values_df.withColumn(
        output_col, avg(output_col).over(peer_window).cast("decimal(31,4)")
    )


def find_outlier_store_days(
    sales_df: DataFrame, min_peers: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Find store-days more than ``mad_threshold`` median absolute deviations (MAD) from the store's weekday median."""
    daily_df = (
        filter_gross_lines(sales_df, STORE, "transaction_date")
        .groupBy(STORE, col("transaction_date").alias("date"))
        .agg(money_sum("amount").alias("total_sales"))
        .withColumn("weekday", weekday("date"))
    )
    peer_window = Window.partitionBy(STORE, "weekday")
    deviation = col("total_sales") - col("median_sales")
    mad = col("median_deviation")
    daily_df = daily_df.withColumn("peer_count", count("*").over(peer_window)).filter(
        col("peer_count") >= min_peers
    )
    daily_df = _with_median(daily_df, "median_sales", col("total_sales"), peer_window)
    daily_df = _with_median(daily_df, "median_deviation", F.abs(deviation), peer_window)
    return daily_df.filter((mad > 0) & (F.abs(deviation) > mad * mad_threshold)).select(
        STORE,
        "date",
        "total_sales",
        col("median_sales").cast("double"),
        mad.cast("double"),
        safe_divide(deviation, mad).alias("score"),
    )


def find_sales_gaps(sales_df: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a store's first sale and the latest sale of any store."""
    active_days_df = materialize(
        filter_not_null(sales_df, STORE, "transaction_date")
        .select(STORE, "transaction_date")
        .distinct()
    )
    max_date = active_days_df.agg(F.max("transaction_date")).scalar()
    next_active_date = lead("transaction_date").over(
        Window.partitionBy(STORE).orderBy("transaction_date")
    )
    gap_end = coalesce(date_sub("next_active", 1), max_date)
    gaps_df = active_days_df.withColumn("next_active", next_active_date).select(
        STORE,
        date_add("transaction_date", 1).alias("first_day"),
        gap_end.alias("last_day"),
        datediff(gap_end, "transaction_date").alias("silent_days"),
        col("next_active").isNull().alias("ongoing"),
    )
    return gaps_df.filter(col("silent_days") >= min_days)


def top_stores_per_day(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """List the top-ranked stores per day, including ties.

    Each row also has the store's share of that day's total sales and its rank on the previous calendar day.
    """
    return find_top_stores(store_ranking(read_star(spark, data_dir)), places)


def geography_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from store to chain level in a single drill-down table.

    ``level`` is ``store``, ``city``, ``region`` or ``chain``, and distinguishes subtotals from nulls in the data.
    Sales are additive across levels; the exact distinct counts of transactions and customers are not.
    """
    return sales_by_place(read_star(spark, data_dir))


def store_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag store-days whose sales are outliers for that store and weekday.

    A day is flagged if it is more than five median absolute deviations (MAD) from the median of at least eight
    such days. ``score`` is the signed distance in MADs, negative when sales are below the median.
    """
    return find_outlier_store_days(read_sales(spark, data_dir))


def store_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each store's sales data, which suggest a closure or missing files.

    Returns one row per gap of seven or more days after a store's first sale. A gap is ``ongoing`` if it extends to
    the latest sale date across all stores.
    """
    return find_sales_gaps(read_sales(spark, data_dir))
