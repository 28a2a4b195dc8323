"""Streaming ingestion of branch files. A file's records must land before the file appears in the deliveries stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.ingest.datasets import CUSTOMERS, SALES
from tillhouse.ingest.deliveries import (
    get_accepted_rows,
    get_accepted_sales,
    validate_files,
    filter_by_dataset,
)
from tillhouse.schemas import DELIVERIES, DELIVERY_RECORDS
from tillhouse.sources.scratch import location_or_scratch
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.tables import read_table
from tillhouse.streaming.folds import CURRENT_CUSTOMERS_VIEW
from tillhouse.streaming.runner import (
    append_batch,
    partition_by_batch_id,
    create_checkpointed_writer,
    run_available_now,
    compact_changes,
    create_changelog_writer,
    staged,
    stream_table,
)

# Called once per micro-batch so that it picks up records that landed after the stream started.
RecordSource = Callable[[], DataFrame]


def sales_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of line items from all accepted sales files, with the ``batch_id`` that last wrote them."""
    return StoredTable(
        spark, f"{location}/live/delivered_sales", partition_by_batch_id()
    )


def load_log_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the load log table, which holds each sales file's validation result and control totals."""
    totals_ddl = "rows_loaded bigint, unpriced_rows bigint, total_qty bigint, first_date date, last_date date"
    schema = f"file_id bigint, verdict string, {totals_ddl}, batch_id bigint"
    return StoredTable(
        spark, f"{location}/live/load_log", partition_by_batch_id(), schema
    )


def customer_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the customer changelog table. Each change has its source record's delivery time, file and position."""
    customer_ddl = "customer_id string, customer_name string, gender string, city string, signup_date date"
    schema = f"delivered_at timestamp_ntz, file_id bigint, record_no bigint, {customer_ddl}, batch_id bigint"
    return StoredTable(
        spark, f"{location}/live/customers_changes", partition_by_batch_id(), schema
    )


def _read_records_in_id_range(
    files_df: DataFrame, read_records: RecordSource
) -> DataFrame:
    """Read the records in the batch's ``file_id`` range, so that the scan can skip data from earlier batches."""
    min_file_id, max_file_id = files_df.agg(F.min("file_id"), F.max("file_id")).first()
    return read_records().filter(col("file_id").between(min_file_id, max_file_id))


def build_sales_writer(
    deliveries_df: DataFrame, read_records: RecordSource, location: str
) -> DataStreamWriter:
    """Build a writer that loads valid sales files into :func:`sales_table` and logs all in :func:`load_log_table`.

    Both writes are idempotent, so a retried batch creates no duplicates.
    """
    spark = deliveries_df.sparkSession
    sales = sales_table(spark, location)
    load_log = load_log_table(spark, location)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        records_df = _read_records_in_id_range(files_df, read_records)
        with staged(spark, validate_files(files_df, records_df)) as validated_df:
            append_batch(sales, get_accepted_sales(validated_df, records_df), batch_id)
            loaded_df = sales.read([str(batch_id)])
            totals_df = loaded_df.groupBy("file_id").agg(
                count("*").alias("rows_loaded"),
                count_if(col("total_price").isNull()).alias("unpriced_rows"),
                F.sum("quantity").alias("total_qty"),
                F.min("transaction_date").alias("first_date"),
                F.max("transaction_date").alias("last_date"),
            )
            log_entries_df = validated_df.select("file_id", "verdict").join(
                totals_df, "file_id", "left"
            )
            append_batch(
                load_log,
                log_entries_df.fillna(0, ["rows_loaded", "unpriced_rows"]),
                batch_id,
            )

    return create_checkpointed_writer(
        filter_by_dataset(deliveries_df, SALES), load_log.path
    ).foreachBatch(process_batch)


def build_customer_writer(
    deliveries_df: DataFrame, read_records: RecordSource, table: StoredTable
) -> DataStreamWriter:
    """Build a writer that upserts into :func:`customer_table`. Late-arriving files never overwrite newer records."""

    def get_changes(files_df: DataFrame) -> DataFrame:
        records_df = _read_records_in_id_range(files_df, read_records)
        return compact_changes(
            get_accepted_rows(
                validate_files(files_df, records_df), records_df, CUSTOMERS
            ),
            CURRENT_CUSTOMERS_VIEW,
        )

    return create_changelog_writer(
        filter_by_dataset(deliveries_df, CUSTOMERS),
        table,
        get_changes,
        CURRENT_CUSTOMERS_VIEW,
    )


def _open_delivery_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordSource]:
    return stream_table(spark, data_dir, DELIVERIES), lambda: read_table(
        spark, data_dir, DELIVERY_RECORDS
    )


def stream_ingest_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each available sales file atomically and exactly once, and return the load log.

    The log has one row per sales file, with its validation result and control totals for the loaded rows. A
    rejected file does not stop the stream. Rerun with the same ``location`` to load new files incrementally.
    """
    location = location_or_scratch(spark, location)
    run_available_now(
        spark, build_sales_writer(*_open_delivery_sources(spark, data_dir), location)
    )
    return load_log_table(spark, location).read().drop("batch_id")


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert all available valid customer files and return the latest record for each customer.

    The record from the latest delivery replaces the entire row, regardless of arrival order. Rerun with the
    same ``location`` to apply new files incrementally.
    """
    table = customer_table(spark, location_or_scratch(spark, location))
    run_available_now(
        spark, build_customer_writer(*_open_delivery_sources(spark, data_dir), table)
    )
    return compact_changes(table.read(), CURRENT_CUSTOMERS_VIEW).select(
        *CUSTOMERS.schema.names, "file_id"
    )
