"""Tests that streaming jobs match the batch result regardless of arrival order, batch boundaries and restarts."""

import os
import random
import shutil
import time
from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import append_part_file, assert_matches_sql, assert_same_rows
from tillhouse.jobs import CLOSING_JOBS
from tillhouse.plain_sql import plain_sql
from tillhouse.plans.nightly import run_nightly_pipeline
from tillhouse.schemas import CUSTOMERS, DELIVERIES, SALES
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming import runner
from tillhouse.streaming.runner import append_batch, partition_by_batch_id
from tillhouse.streaming.sales import stream_customer_features

SOURCE_TABLE_BY_JOB = {
    "stream_fact_sales": SALES,
    "stream_distinct_sales": SALES,
    "stream_daily_sales_kpi": SALES,
    "stream_daily_store_sales": SALES,
    "stream_customer_features": SALES,
    "stream_ingest_sales": DELIVERIES,
    "stream_customer_upsert": DELIVERIES,
}


def split_into_random_parts(table, num_parts):
    rows = generate_edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    return [rows[part::num_parts] for part in range(num_parts)]


def copy_data_without_table(awkward_dir, table, tmp_path):
    return str(
        shutil.copytree(
            awkward_dir,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(f"{table}.parquet"),
        )
    )


def remove_batch_commit(location, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = Path(location).glob("live/*/_checkpoint/commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_stream_is_exactly_once_across_late_files_restarts_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(runner, "ROLL_UP", 2)
    table = SOURCE_TABLE_BY_JOB[name]
    location = str(tmp_path / "tables")
    input_dir = copy_data_without_table(awkward_dir, table, tmp_path)
    for batch_id, rows in enumerate(split_into_random_parts(table, 3)):
        append_part_file(input_dir, table, rows)
        mtime = time.time() - batch_id * 90 * 24 * 3600
        os.utime(
            Path(input_dir, f"{table}.parquet", f"part-{batch_id}.parquet"),
            (mtime, mtime),
        )
        assert_matches_sql(
            CLOSING_JOBS[name](spark, input_dir, location=location),
            input_dir,
            plain_sql(name),
        )
        if batch_id == 1:
            remove_batch_commit(location, batch_id)


def test_missing_landing_files_raise_instead_of_yielding_empty_stream(
    spark, landing, tmp_path
):
    with pytest.raises(FileNotFoundError, match="holds no deliveries"):
        CLOSING_JOBS["stream_ingest_sales"](spark, str(tmp_path))
    run_nightly_pipeline(spark, landing(), str(tmp_path), run_tests=False)
    with pytest.raises(FileNotFoundError, match="holds no sales_transaction_raw"):
        CLOSING_JOBS["stream_daily_sales_kpi"](spark, str(tmp_path))


def test_compaction_limits_partitions_and_commit_files_over_many_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "ROLL_UP", 3)
    monkeypatch.setattr(runner, "BATCHES_KEPT", 2)
    table = StoredTable(spark, str(tmp_path), partition_by_batch_id())
    for batch_id in range(19):
        append_batch(table, spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(map(int, table.folders())) == [8, 17, 18]
    assert (
        len(list(tmp_path.glob("write-*"))),
        len(list(tmp_path.glob("_commits/*.json"))),
    ) == (3, 2)
    assert_same_rows(table.read().select("id"), spark.range(19))
