"""Column-level profiling of input files, to check data quality before a load runs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, length, lit, when

from tillhouse.functions.cells import as_date, as_number, as_text
from tillhouse.ingest.datasets import DATASETS
from tillhouse.ingest.typed import DATE_COLUMNS, NUMBER_COLUMNS
from tillhouse.sources.tables import read_table


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    cells_df = df.unpivot([], None, "column_name", "cell")
    cells_df = cells_df.select(
        "column_name", as_text(col("cell")).alias("text"), lit(1).alias("times")
    )
    # Add a zero-count placeholder row per column so that an empty file's columns still appear in the profile.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    return cells_df.union(placeholders_df).withColumn("table_name", lit(table_name))


def profile_files(files: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts of null, unparseable, distinct and duplicated values for each column of each file.

    Identical values are pre-aggregated before the shuffle, and each distinct value is parsed only once.
    """
    cells_df = reduce(
        DataFrame.union,
        (_unpivot_cells(table_name, df) for table_name, df in files.items()),
    )
    value_counts_df = cells_df.groupBy("table_name", "column_name", "text").agg(
        F.sum("times").alias("times")
    )

    column_name = col("column_name")
    text = col("text")
    frequency = col("times")
    is_invalid_date = column_name.isin(*DATE_COLUMNS) & as_date(text).isNull()
    is_invalid_number = column_name.isin(*NUMBER_COLUMNS) & as_number(text).isNull()
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(text.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(
            when(
                text.isNotNull() & (is_invalid_date | is_invalid_number), frequency
            ).otherwise(0)
        ).alias("unreadable_count"),
        count(text).alias("distinct_count"),
        count_if(text.isNotNull() & (frequency > 1)).alias("repeated_values"),
        F.max(length(text)).alias("max_length"),
    )


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four input files of the next load.

    Returns one row per file and column, with counts of nulls, values that cannot be parsed as the expected date or
    number, distinct values and duplicated values.
    """
    return profile_files(
        {
            dataset.cells: read_table(spark, data_dir, dataset.cells)
            for dataset in DATASETS
        }
    )
