"""Helpers for high-cardinality aggregations that keep task size bounded as tables grow."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tillhouse.operators.joins import lookup
from tillhouse.session import overridden, get_shuffle_partitions
from tillhouse.sources.scratch import materialize

ROWS_PER_TASK = 400_000
# A key is hot if its rows alone make up this fraction of ROWS_PER_TASK.
_HOT_KEY_SHARE = 0.1
_KEY_BUCKETS = 4096


def estimate_task_count(*tables: DataFrame) -> int:
    """Return a task count that uses all cores and limits each task to about :data:`ROWS_PER_TASK` rows.

    This triggers a count, so pass materialized tables: Parquet row counts come from file metadata.
    """
    row_count = sum(table.count() for table in tables)
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        -(-row_count // ROWS_PER_TASK),
    )


def scaled_shuffle_partitions(*tables: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to at least :func:`estimate_task_count` for materialized tables.

    Unlike ``repartition``, this still allows partial aggregation and skew join splitting for hot keys.
    """
    spark = tables[0].sparkSession
    return overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(get_shuffle_partitions(spark), estimate_task_count(*tables))
            )
        },
    )


def repartition_and_group(rows: DataFrame, tasks: int, *keys: str) -> GroupedData:
    """Repartition into ``tasks`` partitions by high-cardinality ``keys``, then group by them.

    By default, Spark partially aggregates a whole file in memory, which barely reduces the data for such keys.
    It then sizes post-shuffle tasks by compressed bytes, so each task again holds millions of groups.
    """
    return rows.repartition(tasks, *keys).groupBy(*keys)


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into regular-key rows, repartitioned by ``key``, and hot-key rows.

    Hot keys are detected by counting rows in a fixed number of hash buckets, so the counts stay small at any key
    cardinality. Keys that share a bucket with a hot key are also treated as hot. No key appears in both outputs.
    """
    bucketed = rows.withColumn("_bucket", pmod(xxhash64(key), _KEY_BUCKETS))
    bucket_counts = materialize(bucketed.groupBy("_bucket").count())
    total_rows = bucket_counts.select(F.sum("count")).first()[0] or 0
    hot_buckets = bucket_counts.filter(
        col("count") > total_rows / _KEY_BUCKETS + _HOT_KEY_SHARE * ROWS_PER_TASK
    )
    regular, hot = (
        lookup(bucketed, broadcast(hot_buckets), "_bucket", how).drop("_bucket")
        for how in ("anti", "semi")
    )
    num_tasks = max(
        get_shuffle_partitions(rows.sparkSession), -(-total_rows // ROWS_PER_TASK)
    )
    return regular.repartition(num_tasks, key), hot
