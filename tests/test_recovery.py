"""Jobs recover from the loss of executors' cached blocks and shuffle files."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows
from tillhouse.jobs import JOBS


def simulate_executor_loss(spark):
    """Drop this session's cached blocks and shuffle files, as if all executors had been replaced."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    ):
        for shuffle_file in Path(local_dir).glob("*/shuffle_*"):
            shuffle_file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "product_abc_classes",
        "duplicate_customer_groups",
        "product_centrality",
        "product_recommendations",
    ],
)
def test_executor_loss_after_each_write_does_not_change_results(
    spark, awkward_dir, monkeypatch, name
):
    expected = JOBS[name](spark, awkward_dir).collect()
    original_write = DataFrameWriter.parquet

    def write_and_lose_executors(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_lose_executors)
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)
