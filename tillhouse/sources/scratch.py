"""Intermediate tables, kept in shared storage so that they survive executor loss."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import Folder, OwnFolder

_application_folders: WeakKeyDictionary[SparkContext, Folder] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    spark_context = spark.sparkContext
    if spark_context not in _application_folders:
        root = Folder(spark, _get_scratch_root(spark)).new_folder("tillhouse")
        root.remove_at_exit()
        _application_folders[spark_context] = Folder(spark, root.path)
    return _application_folders[spark_context].new_folder(purpose)


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether a fully qualified path is under the application's scratch folder."""
    root = _application_folders.get(spark.sparkContext)
    return root is not None and path.startswith(f"{root.path}/")


def location_or_scratch(spark: SparkSession, location: str | None) -> str:
    """Return ``location`` if given, otherwise a new scratch folder for the job's tables."""
    return location or create_scratch_folder(spark, "tables").path


def materialize(rows: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so that they are computed only once.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint, it also
    allows column pruning and gives downstream plans accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark, "step")).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
