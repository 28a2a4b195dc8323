"""Reclaim the storage used by superseded writes.

An application deletes only the files it wrote itself, so a misconfigured location cannot cause data loss. Files
left by earlier runs are counted and listed instead, for the storage system's retention tool to delete.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored import create_empty_df, read_parquet_recursive
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROW_COUNTS_SCHEMA = "layer string, name string, row_count bigint, stored_rows bigint"


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the folders of superseded and failed writes, which are safe to delete once no query is reading them."""
    return [
        folder
        for name in warehouse.stored_names()
        for folder in warehouse.storage(name).superseded_folders()
    ]


def _count_table_rows(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Count each table's current rows and the rows across all its files, without reading any column data."""
    spark = warehouse.spark

    def count_rows(name: str) -> DataFrame:
        current_df = warehouse.table(name)
        all_files_df = read_parquet_recursive(
            spark, warehouse.storage(name).path, current_df.schema
        )
        counts = (df.select(count("*")).scalar() for df in (current_df, all_files_df))
        return spark.range(1, numPartitions=1).select(
            *map(lit, name.split(".")), *counts
        )

    return materialize(
        reduce(
            DataFrame.union,
            map(count_rows, names),
            create_empty_df(spark, StructType.fromDDL(_ROW_COUNTS_SCHEMA)),
        )
    )


def expire_replaced(warehouse: Warehouse) -> DataFrame:
    """Delete this application's superseded or never-committed writes, and log their paths.

    Returns one row per stored table, with the number of ``replaced_rows`` deleted, its ``row_count`` and the
    ``stored_rows`` in the remaining files. The last two differ only by the :func:`superseded_folders` of earlier runs.
    Current data and in-progress writes are never touched, so it is safe to interrupt and rerun. Queries that are
    still reading superseded files will fail, so call this between loads.
    """
    # A load interrupted right after its commit leaves the catalog pointing at the superseded files.
    warehouse.attach_stored()
    names = warehouse.stored_names()
    before_df = _count_table_rows(warehouse, names).select(
        "layer", "name", col("stored_rows").alias("stored_before")
    )
    for name in names:
        for path in warehouse.storage(name).expire_own_writes(commits_kept=1):
            log.info("Deleted %s", path)
    for folder in superseded_folders(warehouse):
        log.warning("Left %s, which an earlier run wrote", folder)
    replaced_rows = (col("stored_before") - col("stored_rows")).alias("replaced_rows")
    counts_df = _count_table_rows(warehouse, names).join(before_df, ["layer", "name"])
    return counts_df.select("layer", "name", replaced_rows, "row_count", "stored_rows")
