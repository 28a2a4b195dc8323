"""File delivery audits: duplicate files, late arrivals and partial files that would replace a full table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    datediff,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.measures import safe_divide
from tillhouse.ingest.datasets import DATASETS, SALES, Dataset
from tillhouse.ingest.deliveries import (
    OK,
    get_accepted_rows,
    validate_files,
    filter_by_dataset,
    read_deliveries,
)
from tillhouse.ingest.load import ParsedFile
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table
from tillhouse.sources.tsv import FileRefused


def find_duplicate_files(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return files with the same dataset, header and records as an earlier file, each paired with the original.

    Files are compared by a 128-bit fingerprint, the XOR of their per-record hashes, so no file has to be
    reassembled. Files with no non-empty records cannot introduce duplicates and are excluded.
    """
    hash_halves = [
        bit_xor(xxhash64(lit(seed), "record_no", "record_text")).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    fingerprints = (
        records.filter(col("record_text") != "")
        .groupBy("file_id")
        .agg(F.count("*").alias("size"), *hash_halves)
    )
    files = materialize(
        deliveries.join(fingerprints, "file_id").select(
            "file_id",
            "delivered_at",
            struct("dataset", "header_text", "size", "half_1", "half_2").alias(
                "content"
            ),
        )
    )
    originals = files.groupBy("content").agg(
        F.min(struct("delivered_at", "file_id")).alias("original")
    )
    return (
        lookup(files, originals, "content")
        .filter(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            "content.dataset",
            "delivered_at",
            col("content.size").alias("record_count"),
            col("original.file_id").alias("original_file_id"),
            col("original.delivered_at").alias("original_delivered_at"),
        )
    )


def measure_lateness(lines: DataFrame) -> DataFrame:
    """Summarize the sale-to-delivery lag in days per store, with exact percentiles. Undated lines are ignored."""
    lag, count = col("lag"), col("count")
    lag_counts = lines.groupBy(
        "store_id", datediff("delivered_at", "transaction_date").alias("lag")
    ).count()
    # Each store has one row per distinct lag, so window partition size is bounded by the date range.
    store_window = Window.partitionBy("store_id")
    lag_counts = lag_counts.filter(lag.isNotNull()).withColumns(
        {
            "so_far": F.sum(count).over(store_window.orderBy(lag)),
            "in_all": F.sum(count).over(store_window),
        }
    )
    percentiles = [
        F.min(when(col("so_far") * 100 >= col("in_all") * percent, lag)).alias(
            f"p{percent}_days"
        )
        for percent in (50, 95)
    ]
    return lag_counts.groupBy("store_id").agg(
        F.sum(count).alias("line_count"),
        safe_divide(F.sum(lag * count), F.sum(count)).alias("mean_days"),
        *percentiles,
        F.max(lag).alias("max_days"),
    )


def compare_ids(dataset: Dataset, stored_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row with a tokenized file's validation result and how many ids a load would keep, drop and add."""
    try:
        verdict, refreshed_df = OK, ParsedFile.from_cells(dataset, cells).checked_rows()
    except FileRefused as exc:
        verdict, refreshed_df = exc.cause, stored_df
    key = dataset.id_column
    tagged_ids = (
        stored_df.select(key, lit(False))
        .union(refreshed_df.select(key, lit(True)))
        .toDF("id", "in_file")
    )
    id_counts = tagged_ids.groupBy("id").agg(
        count_if(~col("in_file")).alias("old"), count_if("in_file").alias("new")
    )
    has_id = col("id").isNotNull()
    old_count = col("old")
    new_count = col("new")
    return id_counts.agg(
        lit(dataset.table).alias("table_name"),
        lit(verdict).alias("verdict"),
        zeroifnull(F.sum(old_count)).alias("stored_rows"),
        lit(cells.count()).cast("long").alias("file_rows"),
        count_if(has_id & (old_count > 0) & (new_count > 0)).alias("kept_ids"),
        count_if(has_id & (new_count == 0)).alias("lost_ids"),
        count_if(has_id & (old_count == 0)).alias("new_ids"),
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under a new id and would produce duplicate rows if loaded.

    Returns one row per duplicate, with the earliest file that has the same header and records. Copies of a
    rejected file cannot introduce duplicates and are excluded.
    """
    deliveries, records = read_deliveries(spark, data_dir)
    return find_duplicate_files(
        validate_files(deliveries, records).filter(col("verdict") == OK), records
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each store's sales arrive, which indicates how long daily metrics remain subject to change.

    Returns one row per store id in the accepted sales files. Lag is measured in days from sale to delivery, over
    all dated lines. Redelivered files are deduplicated, keeping the first delivery.
    """
    deliveries, records = read_deliveries(spark, data_dir)
    validated_files = materialize(
        validate_files(filter_by_dataset(deliveries, SALES), records)
    )
    deduplicated_files = validated_files.join(
        find_duplicate_files(validated_files, records).select("file_id"),
        "file_id",
        "left_anti",
    )
    return measure_lateness(get_accepted_rows(deduplicated_files, records, SALES))


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that the next full refresh would keep, drop and add, to catch partial files before loading.

    Returns one row per raw table. Sales are keyed by transaction id, and null ids contribute only to row counts.
    ``verdict`` is either ``ok`` or the reason the load would reject the file, in which case every id is kept.
    """

    def compare_dataset(dataset: Dataset) -> DataFrame:
        return compare_ids(
            dataset,
            *(
                read_table(spark, data_dir, name)
                for name in (dataset.table, dataset.cells)
            ),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(compare_dataset, dataset) for dataset in DATASETS]
        ),
    )
