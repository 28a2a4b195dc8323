"""Tests for stored tables, the catalog, scratch space and the database sink."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, make_df
from tillhouse.schemas import SALES, SCHEMAS
from tillhouse.sources import scratch
from tillhouse.sources.stored import Partitioning, StoredTable, partition_by_month
from tillhouse.sources.warehouse import Warehouse, qualify_name

JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)


def make_dated_df(spark, *rows):
    return make_df(spark, rows, "day date, value int")


def test_failed_write_keeps_existing_rows_and_leaves_no_data_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(spark.range(100).select((lit(1) / (col("id") - 99)).alias("id")))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert not list(tmp_path.glob("write-000002-*/*.parquet"))


def test_overwrite_can_read_same_table_and_readers_keep_their_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(10,), (11,)])
    assert [Path(path).name[:12] for path in table.superseded_folders()] == [
        "write-000001"
    ]


def test_expires_only_own_writes_unreferenced_by_recent_commits(spark, tmp_path):
    StoredTable(spark, str(tmp_path), partition_by_month("day")).replace(
        make_dated_df(spark, (FEBRUARY, 1))
    )
    table = StoredTable(spark, str(tmp_path), partition_by_month("day"))
    table.replace(make_dated_df(spark, (JANUARY, 2), (FEBRUARY, 2)))
    for value in (3, 4, 5):
        table.replace(make_dated_df(spark, (FEBRUARY, value)), ["2025-02-01"])
        table.expire_own_writes(commits_kept=2)
    assert sorted(
        int(path.name.split("-")[1]) for path in tmp_path.glob("write-*")
    ) == [1, 2, 4, 5]
    assert_same_rows(table.read(), [(JANUARY, 2), (FEBRUARY, 5)])


def test_concurrent_write_fails_on_commit_conflict(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(5),
            check=lambda: StoredTable(spark, str(tmp_path)).replace(spark.range(1)),
        )
    assert table.read().count() == 1


def test_replaces_adds_and_drops_partitions_in_one_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by_month("day"))
    table.replace(make_dated_df(spark, (JANUARY, 1), (None, 2), (date(2025, 3, 1), 3)))
    table.replace(
        make_dated_df(spark, (FEBRUARY, 4), (None, 5)),
        ["2025-02-01", "2025-03-01", "undated"],
    )
    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 4), (None, 5)])
    assert_same_rows(table.read(["undated", "1999-01-01"]), [(None, 5)])


def test_rejects_partition_overwrite_that_could_lose_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by_month("day"))
    table.replace(make_dated_df(spark, (JANUARY, 1)))
    with pytest.raises(ValueError, match="outside"):
        table.replace(make_dated_df(spark, (JANUARY, 2)), ["2025-02-01"])
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(
            spark, str(tmp_path), Partitioning("parity", col("value") % 2)
        ).replace(make_dated_df(spark), ["0"])
    assert_same_rows(table.read(), [(JANUARY, 1)])


def test_layers_are_lower_cased_and_default_to_marts():
    assert [qualify_name(layer, "m") for layer in ("Staging", "MART", None)] == [
        "staging.m",
        "mart.m",
        "marts.m",
    ]


def test_view_reflects_replaced_table_and_table_schema_can_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    warehouse.replace_table("mart.numbers", spark.range(2))
    warehouse.replace_view("mart.total", "SELECT sum(id) AS total FROM mart.numbers")
    assert spark.table("mart.total").first().total == 1
    warehouse.replace_table("mart.numbers", spark.range(5))
    assert spark.table("mart.total").first().total == 10
    assert warehouse.replace_table(
        "mart.numbers", spark.range(1).withColumn("x", lit(1))
    ).columns == ["id", "x"]


def test_ensure_table_registers_existing_data_in_new_catalog(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace_table("raw.numbers", spark.range(3))
    spark.sql("DROP DATABASE raw CASCADE")
    Warehouse(spark, str(tmp_path)).ensure_table("raw.numbers", spark.range(0).schema)
    assert spark.table("raw.numbers").count() == 3


def test_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE DATABASE raw")
    spark.range(4).write.saveAsTable("raw.numbers")
    with pytest.raises(ValueError, match="no external table"):
        Warehouse(spark, str(tmp_path)).replace_table("raw.numbers", spark.range(1))
    assert spark.table("raw.numbers").count() == 4


def test_catalog_reflects_partition_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    partitioning = partition_by_month("day")
    warehouse.replace_partitions(
        "mart.days",
        make_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)),
        partitioning,
    )
    table = warehouse.replace_partitions(
        "mart.days",
        make_dated_df(spark, (JANUARY, 4)),
        partitioning,
        ["2025-01-01", "undated"],
    )
    assert_same_rows(table, [(JANUARY, 4, "2025-01-01"), (FEBRUARY, 2, "2025-02-01")])


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    isolated_session = spark.newSession()
    isolated_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    monkeypatch.setattr(scratch, "_application_folders", {})
    files = scratch.materialize(isolated_session.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(tmp_path) for file in files
    )
