"""Helpers for reading a table as a stream, incrementally updating a stored table, and running the query.

The functions in this package return configured writers. :func:`run_available_now` processes the available data
and stops; :func:`start` keeps the query running. Both resume from the checkpoint in the table's folder.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import SCHEMAS
from tillhouse.session import overridden
from tillhouse.sources.files import Folder, escape_glob
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.stored import Partitioning, StoredTable
from tillhouse.sources.tables import table_file_name

BATCH_BYTES = 64 * 1024**3
# A query on a live table must finish within this many batches, after which its input files may be deleted.
BATCHES_KEPT = 20
ROLL_UP = 16
# By default Spark ignores files over a week older than the newest one, which could skip moved or copied files.
_UNLIMITED_FILE_AGE = "365000d"

# Late data is never dropped, so there is no watermark to evict state. The state must therefore be kept on disk.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, regardless of file age.

    A warehouse's raw tables are not supported: each refresh rewrites all rows, which would be ingested again.
    """
    folder = Folder(spark, data_dir)
    if not folder.has(table_file_name(name)):
        raise FileNotFoundError(
            f"{data_dir} holds no {table_file_name(name)}. A stream reads files as they land there."
        )
    # Use a glob pattern so that the path can be either a single file or a folder.
    pattern = f"{escape_glob(folder.path)}/{{{table_file_name(name)}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(pattern)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store."""
    with overridden(spark, ROCKSDB_STATE_CONF):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def create_checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that checkpoints under the table's ``path``, so data and checkpoint share a lifecycle."""
    return stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")


def create_parquet_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends to a Parquet folder. Spark's file sink commits each batch once, even on retry."""
    return (
        create_checkpointed_writer(stream_df, path)
        .format("parquet")
        .option("path", path)
    )


@contextmanager
def staged(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch and read it back in ``spark``, as the stream's session lacks adaptive execution."""
    folder = create_scratch_folder(spark, "batch")
    try:
        batch.write.parquet(folder.path)
        yield spark.read.schema(batch.schema).parquet(folder.path)
    finally:
        folder.remove()


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    last_commit = table.last_commit()
    return last_commit is not None and last_commit.batch_id == batch_id


def partition_by_batch_id() -> Partitioning:
    """Partition by ``batch_id``, as required by :func:`append_batch`."""
    return Partitioning("batch", col("batch_id").cast("string"))


def compact_changes(changes: DataFrame, query: str) -> DataFrame:
    """Compact a changelog into its current rows using a query from :mod:`tillhouse.streaming.folds`."""
    return changes.sparkSession.sql(query, changes=changes)


def append_batch(
    table: StoredTable,
    rows: DataFrame,
    batch_id: int,
    compaction_query: str | None = None,
) -> None:
    """Idempotently append a micro-batch to a table as a new partition.

    Every 16th batch merges the partitions of the previous 15, every 256th those of the previous 255, and so
    on, applying ``compaction_query`` if given. The partition count and write amplification therefore grow
    only logarithmically with the number of batches.
    """
    if _is_batch_committed(table, batch_id):
        return
    span, batch_id_col = 1, lit(batch_id).cast("long")
    while (batch_id + 1) % (span * ROLL_UP) == 0:
        span *= ROLL_UP
    partitions_to_merge = (
        [key for key in table.folders() if int(key) > batch_id - span]
        if table.exists()
        else []
    )
    if partitions_to_merge:
        merged_df = table.read(partitions_to_merge).unionByName(
            rows.withColumn("batch_id", batch_id_col)
        )
        rows = (
            compact_changes(merged_df, compaction_query)
            if compaction_query
            else merged_df
        ).select(*rows.columns)
    table.replace(
        rows.withColumn("batch_id", batch_id_col),
        [*partitions_to_merge, str(batch_id)],
        batch_id=batch_id,
    )
    table.expire_own_writes(BATCHES_KEPT)


def create_changelog_writer(
    stream_df: DataFrame,
    table: StoredTable,
    get_changes: Callable[[DataFrame], DataFrame],
    compaction_query: str,
) -> DataStreamWriter:
    """Create a merge-on-read upsert writer, for tables whose changes are not confined to a few partitions.

    Changes are appended to a changelog, and readers apply :func:`compact_changes` to get the current rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(table.spark, get_changes(batch)) as changes_df:
            append_batch(table, changes_df, batch_id, compaction_query)

    return (
        create_checkpointed_writer(stream_df, table.path)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def create_upsert_writer(
    stream_df: DataFrame,
    table: StoredTable,
    get_changes: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Create a writer that overwrites each batch's affected partitions with ``merge(existing_df, changes_df)``.

    The batch ID is committed atomically with the rows, so a retried batch is applied only once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Compute the batch even if it is already committed, because that is what advances the streaming state.
        with staged(table.spark, get_changes(batch)) as changes_df:
            if not _is_batch_committed(table, batch_id):
                affected_partitions = table.touched_by(changes_df.select(table.label))
                table.replace(
                    merge(table.read(affected_partitions), changes_df),
                    affected_partitions,
                    batch_id=batch_id,
                )
                table.expire_own_writes(BATCHES_KEPT)

    return (
        create_checkpointed_writer(stream_df, table.path)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
