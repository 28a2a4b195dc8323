"""Incremental upserts by id, which avoid reloading all history, and diffs showing what a full refresh changes.

Each job takes the path of a tab-separated ``file``. If omitted, the next file's cells are read from the data folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.ingest.datasets import CUSTOMERS, SALES, Dataset
from tillhouse.ingest.load import sound_rows
from tillhouse.models.registry import evaluate_view
from tillhouse.operators.joins import with_hash_join_hint, lookup, with_known_size
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored import Partitioning, StoredTable, partition_by_month
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

MERGED_CUSTOMERS_TABLE = "merged.customers"
MERGED_SALES_TABLE = "merged.sales"

KEPT, INSERTED = "kept", "inserted"


def find_matching_rows(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Materialize the distinct rows of ``target_df`` whose key is in ``source_df``. Pass only the columns needed.

    Most source ids are new, so there are few matches and removing them rarely requires a shuffle.
    """
    source_ids_df = with_known_size(source_df.select(key).distinct())
    return materialize(
        lookup(
            target_df, with_hash_join_hint(source_ids_df), key, "left_semi"
        ).distinct()
    )


def compute_content_hash(df: DataFrame) -> int:
    """Return an order-independent hash of the rows, used to identify a file by its content."""
    hash_sum = df.agg(
        F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))
    ).first()[0]
    return int(hash_sum or 0) % (1 << 63)


def changed_days_table(sales_table: StoredTable) -> StoredTable:
    """Return the change log of ``sales_table``: each ``date`` that gained or lost rows, and its latest ``merge``.

    Merge numbers match the log's commit numbers. Merging the same file twice in a row counts as one merge.
    """
    return StoredTable(
        sales_table.spark,
        f"{sales_table.path}_touched_days",
        schema="date date, merge bigint",
    )


def _record_changed_days(
    sales_table: StoredTable, content_hash: int, days_df: DataFrame
) -> None:
    change_log = changed_days_table(sales_table)
    last_commit = change_log.last_commit()
    if last_commit is None or last_commit.batch_id != content_hash:
        new_entries_df = days_df.select(
            "*", lit(last_commit.number + 1 if last_commit else 1)
        )
        change_log.replace(
            change_log.read()
            .union(new_entries_df)
            .groupBy("date")
            .agg(F.max("merge").alias("merge")),
            batch_id=content_hash,
        )


def upsert_by_id(
    table: StoredTable,
    source_df: DataFrame,
    key: str,
    known_action: str,
    day: str | None = None,
) -> DataFrame:
    """Replace all stored rows for each id in ``source_df`` with its source rows in one commit, and return the table.

    Only partitions that gain or lose rows are rewritten. ``action`` records what this merge did to each
    row. Source rows with a null id could never be matched again, so they are quarantined in the table
    ``<path>_without_id``, with one partition per file. Merging the same rows twice therefore adds no duplicates.
    If a ``day`` column is given, :func:`changed_days_table` is updated before the merge commits.
    """
    has_id = col(key).isNotNull()
    content_hash = compute_content_hash(source_df)
    date_columns = [day] if day else []
    quarantine_table = StoredTable(
        table.spark, f"{table.path}_without_id", Partitioning("file", lit(content_hash))
    )
    quarantine_table.replace(source_df.filter(~has_id), [str(content_hash)])
    source_df = source_df.filter(has_id)

    matched_df = find_matching_rows(
        table.read().select(key, *date_columns, table.label.alias("label")),
        source_df,
        key,
    )
    if day:
        _record_changed_days(
            table, content_hash, matched_df.select(day).union(source_df.select(day))
        )
    affected_partitions = table.touched_by(
        matched_df.select("label").union(source_df.select(table.label))
    )
    matched_ids_df = matched_df.select(
        key, lit(known_action).alias("action")
    ).distinct()
    upserts_df = lookup(source_df, matched_ids_df, key, "left").fillna(
        {"action": INSERTED}
    )
    retained_df = lookup(
        table.read(affected_partitions), matched_ids_df, key, "left_anti"
    ).withColumn("action", lit(KEPT))
    table.replace(retained_df.unionByName(upserts_df), affected_partitions)

    unaffected_df = table.read(table.folders().keys() - affected_partitions).withColumn(
        "action", lit(KEPT)
    )
    return unaffected_df.unionByName(table.read(affected_partitions))


def diff_by_id(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per id whose old and new rows differ, including in duplicate counts, with the changed columns.

    Rows are compared by aggregation rather than collected per id, so an id can have any number of rows.
    """
    columns = old_df.drop(key).columns
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    old_count = col("old_rows")
    new_count = col("new_rows")
    value_counts_df = (
        combined_df.filter(col(key).isNotNull())
        .groupBy(key, *(col(name).cast("string").alias(name) for name in columns))
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .unpivot([key, "old_rows", "new_rows"], columns, "column", "value")
        .groupBy(key, "column", "value")
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            bool_or(old_count != new_count).alias("differs"),
        )
    )
    column_name = col("column")
    is_added_or_removed = (old_count == 0) | (new_count == 0)
    changed_name_exprs = [
        when(bool_or((column_name == name) & is_added_or_removed), name)
        for name in columns
    ]
    id_summary_df = value_counts_df.groupBy(key).agg(
        F.sum(when(column_name == columns[0], old_count)).alias("old_rows"),
        F.sum(when(column_name == columns[0], new_count)).alias("new_rows"),
        bool_or("differs").alias("differs"),
        concat_ws(",", *changed_name_exprs).alias("changed_columns"),
    )
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    changed_columns = when(~is_added_or_removed, col("changed_columns"))
    return id_summary_df.filter("differs").select(
        key,
        change_type.alias("change_type"),
        old_count,
        new_count,
        changed_columns.alias("changed_columns"),
    )


def _merge_file(
    table: StoredTable,
    data_dir: str,
    dataset: Dataset,
    file: str | None,
    **options: str,
) -> DataFrame:
    """Merge a file into ``table``, initializing it from the raw table if it does not exist."""
    spark = table.spark

    def initialize_table() -> None:
        if not table.exists():
            table.replace(
                read_table(spark, data_dir, dataset.table).withColumn(
                    "action", lit(KEPT)
                )
            )

    source_df, _ = run_concurrently(
        spark, [partial(sound_rows, spark, data_dir, dataset, file), initialize_table]
    )
    return upsert_by_id(table, source_df, dataset.id_column, **options)


def customer_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file: str | None = None,
) -> DataFrame:
    """Upsert the customer file into the stored customers, retaining customers that are missing from the file.

    The file's rows for an id replace all stored rows for that id. Returns the full table, with each row's
    ``action``: ``updated``, ``inserted`` or ``kept``. A file that fails load validation changes nothing.
    """
    table = Warehouse(spark, location).storage(MERGED_CUSTOMERS_TABLE)
    return _merge_file(table, data_dir, CUSTOMERS, file, known_action="updated")


def sales_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file: str | None = None,
) -> DataFrame:
    """Merge new, late-arriving and corrected transactions into the stored sales.

    Line items have no key, so each transaction is replaced as a whole. Returns the full table, with each line's
    ``action``: ``replaced``, ``inserted`` or ``kept``. Only the month partitions that gain or lose a line are
    rewritten. A file that fails load validation changes nothing.
    """
    table = Warehouse(spark, location).storage(
        MERGED_SALES_TABLE, partition_by_month("transaction_date")
    )
    return _merge_file(
        table, data_dir, SALES, file, known_action="replaced", day="transaction_date"
    )


def customer_refresh_diff(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """List the customers that a full refresh would add, remove or change in the dimension.

    Returns one row per affected id, with the columns that differ. Both sides get the same cleaning as the dimension,
    so differences in surrounding whitespace or gender casing are ignored.
    """
    old_df = read_table(spark, data_dir, CUSTOMERS.table)
    new_df = sound_rows(spark, data_dir, CUSTOMERS, file, otherwise=old_df)
    old_dim_df, new_dim_df = (
        evaluate_view("dim_customer", {CUSTOMERS.table: df}) for df in (old_df, new_df)
    )
    return diff_by_id(old_dim_df, new_dim_df, "customer_id")
