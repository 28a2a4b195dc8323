"""Input tables. A data folder is a warehouse or holds one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_LAYER, SALES, SCHEMAS
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import WHOLE_TABLE_PARTITION, StoredTable


def table_file_name(name: str) -> str:
    """Return the name of the Parquet file or folder for a table."""
    return f"{name}.parquet"


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a table's data path, or None if not found. In a warehouse, this is its last committed load."""
    folder = Folder(spark, data_dir)
    if folder.has(table_file_name(name)):
        return f"{folder.path}/{table_file_name(name)}"
    raw_table = StoredTable(spark, f"{data_dir}/{RAW_LAYER}/{name}")
    return raw_table.folders()[WHOLE_TABLE_PARTITION] if raw_table.exists() else None


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's data path, raising ``FileNotFoundError`` if the table does not exist."""
    path = find_table_path(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}.")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if it has none.

    Tables of raw file cells have no declared schema, because their columns come from the file's header.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(require_table_path(spark, data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table, which has one row per receipt line item."""
    return read_table(spark, data_dir, SALES)
