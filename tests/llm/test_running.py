"""Test running the corpus jobs from the CLI and with simulated executor loss after every Parquet write."""

import pytest
from pyspark.sql import DataFrameWriter

from corpus_pipeline import run
from tests.support import assert_same_rows, get_sample_dir
from tests.test_recovery import simulate_executor_loss
from tillhouse.llm import jobs
from tillhouse.llm.__main__ import main
from tillhouse.llm.token_shards import TokenShards


def test_cli_writes_results_and_persists_token_files(spark, tmp_path):
    for job in ("token_files", "formatted_chats"):
        main([job, get_sample_dir("sf0.001"), str(tmp_path / job)])
    assert "loss_spans" in spark.read.parquet(str(tmp_path / "formatted_chats")).columns
    persisted_df = (
        TokenShards(spark, str(tmp_path / "token_files-tokens"))
        .documents()
        .select("id", "n_tokens")
    )
    assert_same_rows(
        persisted_df,
        spark.read.parquet(str(tmp_path / "token_files")).select("doc_id", "n_tokens"),
    )


@pytest.mark.parametrize(
    "job", [run, jobs.token_files, jobs.main_texts, jobs.surrogate_texts]
)
def test_executor_loss_after_each_write_does_not_change_results(
    spark, monkeypatch, job
):
    expected = job(spark, get_sample_dir("sf0.001")).collect()
    original_write = DataFrameWriter.parquet

    def write_and_lose_executors(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_lose_executors)
    assert_same_rows(job(spark, get_sample_dir("sf0.001")), expected)
