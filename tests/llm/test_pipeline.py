"""Test the corpus pipeline on synthetic documents that exercise each stage."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_ITEM = generate_text("exam", 30)


def write_corpus(spark, output_dir, rows):
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 1000), "en", "ab"[i % 2]) for i in range(40)]
    texts_to_drop = [
        generate_text(50).replace(" ", "### "),
        clean_rows[0][1],
        clean_rows[1][1] + " end",
        f"{generate_text(51)} {BENCHMARK_ITEM}",
    ]
    rows = clean_rows + [
        (100 + i, text, "en", "a") for i, text in enumerate(texts_to_drop)
    ]
    result = run(spark, write_corpus(spark, tmp_path, rows)).collect()
    # The budget is 150% of the word count. Source "a" has a 75% share but is capped at two epochs, leaving one for "b".
    assert Counter(tuple(row[:4]) for row in result) == {
        row: 2 if row[3] == "a" else 1 for row in clean_rows
    }
    assert {row.shard for row in result} == set(range(8))
    assert len({(row.shard, row.slot) for row in result}) == len(result)


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, name, stage
):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA),
        "row doc kept draw key",
    )
    result = stage(spark, docs, write_corpus(spark, tmp_path, []))
    assert result.columns == docs.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    output_rows = {tuple(row[: len(docs.columns)]) for row in result.collect()}
    assert output_rows and output_rows <= set(map(tuple, docs.collect()))


@pytest.mark.parametrize("rows", [[], [(0, None, None, None)]])
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert run(spark, write_corpus(spark, tmp_path, rows)).collect() == []
