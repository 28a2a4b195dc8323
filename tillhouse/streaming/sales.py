"""Streaming jobs that incrementally update the fact table and analytics models from sales and static dimensions.

Late rows and rows with a null date are never dropped, and results do not depend on arrival order,
batch boundaries or restarts. Each job processes the available data and stops; rerunning it with the same
``location`` resumes from the checkpoint.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import TOTAL_MONEY, safe_divide
from tillhouse.models.analytics import (
    STORE_DAY_COLUMNS,
    as_of_or_today,
    join_store_attributes,
    rank_stores,
    aggregate_store_days,
)
from tillhouse.models.registry import read_star, evaluate_star_view
from tillhouse.models.star import (
    CUSTOMER,
    DIMENSION_KEYS,
    StarSchema,
    fact_quantity_sum,
    fact_sales_sum,
)
from tillhouse.operators.groups import scaled_shuffle_partitions
from tillhouse.operators.joins import null_safe_join
from tillhouse.schemas import SALES
from tillhouse.sources.scratch import location_or_scratch
from tillhouse.sources.stored import StoredTable, partition_by_month
from tillhouse.streaming.folds import CURRENT_FEATURES_VIEW
from tillhouse.streaming.runner import (
    create_parquet_append_writer,
    partition_by_batch_id,
    run_available_now,
    compact_changes,
    create_changelog_writer,
    stream_table,
    create_upsert_writer,
)
from tillhouse.streaming.totals import RunningTotals

_TOTALS_SCHEMA = f"total_sales {TOTAL_MONEY}, total_qty bigint"


def get_kpi_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the live daily KPI table, which includes each day's transaction count as ``receipts``."""
    measures = "unique_customers bigint, receipts bigint, avg_price_per_unit double, avg_order_value double"
    return StoredTable(
        spark,
        f"{location}/live/daily_kpi",
        schema=f"date date, {_TOTALS_SCHEMA}, {measures}",
    )


def get_ranking_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the live store ranking table, partitioned by month."""
    schema = f"date date, store_id string, store_name string, store_city string, {_TOTALS_SCHEMA}, sales_rank_in_day bigint"
    return StoredTable(
        spark, f"{location}/live/store_ranking", partition_by_month("date"), schema
    )


def get_feature_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the customer feature changelog table. Recency is not stored because it depends on the as-of date."""
    schema = f"customer_id string, monetary {TOTAL_MONEY}, last_transaction_date date, frequency long, batch_id long"
    return StoredTable(
        spark,
        f"{location}/live/customer_features_changes",
        partition_by_batch_id(),
        schema,
    )


def create_kpi_writer(star: StarSchema, table: StoredTable) -> DataStreamWriter:
    """Create a writer that upserts into :func:`get_kpi_table` from a star schema with streaming sales."""
    daily_totals = RunningTotals(
        keys=["date"],
        totals={"total_sales": fact_sales_sum(), "total_qty": fact_quantity_sum()},
        distinct={"unique_customers": CUSTOMER, "receipts": "transaction_id"},
    )
    averages = {
        "avg_price_per_unit": safe_divide("total_sales", "total_qty"),
        "avg_order_value": safe_divide("total_sales", "receipts"),
    }

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return daily_totals.merge(existing_df, changes_df).withColumns(averages)

    sales_df = star.lines(*DIMENSION_KEYS).withColumnRenamed("transaction_date", "date")
    return create_upsert_writer(
        daily_totals.state(sales_df), table, daily_totals.changes, merge
    )


def create_ranking_writer(star: StarSchema, table: StoredTable) -> DataStreamWriter:
    """Create a writer that upserts into :func:`get_ranking_table`.

    Ranks are recomputed because a sale at one store can change the ranks of other stores on that day.
    """

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_join(
            existing_df.drop("sales_rank_in_day"),
            changes_df,
            STORE_DAY_COLUMNS,
            "left_anti",
        )
        return rank_stores(unchanged_df.unionByName(changes_df))

    return create_upsert_writer(
        aggregate_store_days(star),
        table,
        lambda totals_df: join_store_attributes(totals_df, star),
        merge,
    )


def create_feature_writer(star: StarSchema, table: StoredTable) -> DataStreamWriter:
    """Create a changelog writer for :func:`get_feature_table`, limited to customers in the customer dimension."""
    customer_totals = RunningTotals(
        keys=[CUSTOMER],
        totals={
            "monetary": fact_sales_sum(),
            "last_transaction_date": F.max("transaction_date"),
        },
        distinct={"frequency": "transaction_id"},
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        return customer_totals.changes(batch_df).join(
            star.listings(CUSTOMER), CUSTOMER, "left_semi"
        )

    sales_df = star.lines(*DIMENSION_KEYS).filter(col(CUSTOMER).isNotNull())
    return create_changelog_writer(
        customer_totals.state(sales_df), table, compute_changes, CURRENT_FEATURES_VIEW
    )


def _read_streaming_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return replace(
        read_star(spark, data_dir), sales=stream_table(spark, data_dir, SALES)
    )


def _materialize_to_parquet(stream_df: DataFrame, path: str) -> DataFrame:
    spark = stream_df.sparkSession
    run_available_now(spark, create_parquet_append_writer(stream_df, path))
    return spark.read.schema(stream_df.schema).parquet(path)


def stream_fact_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Enrich new sales rows, append them to the fact table and return the full table."""
    star = _read_streaming_star(spark, data_dir)
    # Size shuffle partitions by the dimensions: each task holds its share of them in memory, but none of the batch.
    with scaled_shuffle_partitions(star.customers, star.products, star.stores):
        fact_df = evaluate_star_view("fact_sales", star)
        return _materialize_to_parquet(
            fact_df, f"{location_or_scratch(spark, location)}/live/fact_sales"
        )


def stream_distinct_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate and append new sales rows, however late a duplicate arrives, and return the full table."""
    deduplicated_df = stream_table(spark, data_dir, SALES).dropDuplicates()
    return _materialize_to_parquet(
        deduplicated_df, f"{location_or_scratch(spark, location)}/live/distinct_sales"
    )


def stream_daily_sales_kpi(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the daily KPIs with new sales and return them."""
    table = get_kpi_table(spark, location_or_scratch(spark, location))
    run_available_now(
        spark, create_kpi_writer(_read_streaming_star(spark, data_dir), table)
    )
    return table.read().drop("receipts")


def stream_daily_store_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the daily store ranking with new sales and return it."""
    table = get_ranking_table(spark, location_or_scratch(spark, location))
    run_available_now(
        spark, create_ranking_writer(_read_streaming_star(spark, data_dir), table)
    )
    return table.read()


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    location: str | None = None,
) -> DataFrame:
    """Update the customer features with new sales and return them, with recency relative to ``as_of``."""
    table = get_feature_table(spark, location_or_scratch(spark, location))
    run_available_now(
        spark, create_feature_writer(_read_streaming_star(spark, data_dir), table)
    )
    recency = datediff(as_of_or_today(as_of), "last_transaction_date").alias(
        "recency_days"
    )
    features_df = compact_changes(table.read(), CURRENT_FEATURES_VIEW)
    return features_df.select(
        CUSTOMER,
        "frequency",
        "monetary",
        "last_transaction_date",
        recency,
        "avg_order_value",
    )
