"""Test that shard assignment is balanced and deterministic, with contiguous slots, across varied inputs."""

from collections import defaultdict

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, get_sample_dir
from tillhouse.llm.jobs import balanced_shards
from tillhouse.llm.sharding import assign_shards, write_shards


def get_shard_sizes(rows):
    """Return each shard's size in bytes, after asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def assert_balanced(rows, num_shards, tolerance):
    sizes = get_shard_sizes(rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(num_shards), sum(sizes.values()) / num_shards),
        rel=tolerance,
    )


def test_hot_key_is_split_to_keep_shards_balanced(spark):
    docs = documents(
        spark, [generate_text("hot" if i % 3 == 0 else i, 5) for i in range(9000)]
    )
    assert_balanced(assign_shards(docs, 7, tolerance=0.005).collect(), 7, 0.005)


def test_small_duplicate_groups_stay_in_same_shard(spark):
    rows = assign_shards(
        documents(spark, [generate_text(i % 400, 5) for i in range(4000)]),
        4,
        tolerance=0.05,
    ).collect()
    assert_balanced(rows, 4, 0.05)
    assert len({(row.text, row.shard) for row in rows}) == 400


def test_assignment_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [generate_text(i, 5) for i in range(200)])
    baseline = assign_shards(docs, 3).collect()
    assert_same_rows(assign_shards(docs.repartition(7), 3), baseline)
    assert set(assign_shards(docs, 3, seed=1).collect()) != set(baseline)


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA),
        "key _key ________part cell",
    )
    sharded_df = assign_shards(
        docs.selectExpr("*", "'old' AS size", "'old' AS shard", "'old' AS slot"), 8
    )
    assert_same_rows(sharded_df.drop("size", "shard", "slot"), docs)
    rows = sharded_df.collect()
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert get_shard_sizes(rows).keys() <= set(range(8))
    first, second = sorted((row.shard, row.slot) for row in rows if row.doc_id == 20)
    assert second == (first[0], first[1] + 1)


@pytest.mark.parametrize(
    "texts, shards", [([], 8), (["only"], 8), (["a", "b", "c"], 1)]
)
def test_handles_few_rows_or_single_shard(spark, texts, shards):
    sizes = get_shard_sizes(assign_shards(documents(spark, texts), shards).collect())
    assert sum(sizes.values()) == sum(len(text) + 1 for text in texts)


def test_shards_stay_balanced_at_max_partition_count(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.sharding._MOST_PARTS", 4)
    docs = documents(spark, [generate_text(i, 5) for i in range(3000)])
    assert_balanced(
        assign_shards(docs, 7, tolerance=0.01, part_bytes=1).collect(), 7, 0.01
    )


def test_written_shards_match_assignment(spark, tmp_path):
    docs = make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)
    manifest_df = write_shards(docs, str(tmp_path / "all"), 3)
    sharded_df = assign_shards(docs, 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "all")).select(*sharded_df.columns),
        sharded_df,
    )
    assert {row.shard: row.size for row in manifest_df.collect()} == get_shard_sizes(
        sharded_df.collect()
    )
    assert write_shards(docs.limit(0), str(tmp_path / "none"), 3).isEmpty()


def test_job_balances_shards_with_single_shuffle(spark):
    result = balanced_shards(spark, get_sample_dir("sf0.1"))
    assert_no_python_udfs(result)
    assert get_executed_plan(result).count("Exchange ") == 1
    assert_balanced(result.collect(), 8, 0.01)
