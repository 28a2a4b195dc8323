"""Test the CLI. Each command starts with an empty catalog to simulate a separate process.

All customer data and malformed files are synthetic.
"""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows, reset_catalog, query
from tillhouse.cli import main
from tillhouse.ingest.datasets import DATASETS
from tillhouse.sources.tables import read_table


@pytest.fixture
def tillhouse(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""

    def run_command(*argv):
        reset_catalog(spark)
        return main(list(map(str, argv))), capsys.readouterr().out

    return run_command


def test_nightly_reports_each_step_and_rejected_load_exits_nonzero(
    tillhouse, landing, tmp_path
):
    exit_code, stdout = tillhouse(
        "nightly", landing(), tmp_path, "--as-of", "2025-08-01"
    )
    assert exit_code == 0 and "daily_store_sales       done" in stdout
    exit_code, stdout = tillhouse(
        "load", "sales", landing(sales=[["T9", "someday"]]), tmp_path
    )
    assert exit_code == 1 and "refused  bad_date" in stdout
    assert tillhouse("test", tmp_path) == (0, "14 of 14 tests passed.\n")


def test_load_build_and_test_commands_run_separately(
    spark, tillhouse, landing, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "result"
    landing_dir = landing(
        customers=[["C1"], ["C1"]],
        sales=[["T1", "22/07/2025", "C1", "P1", "S1", "2", "5"]],
    )
    exit_code, stdout = tillhouse("build", warehouse_dir)
    assert exit_code == 1 and "no rows in customers_raw" in stdout
    for dataset in DATASETS:
        assert (
            tillhouse(
                "load",
                dataset.name,
                landing_dir,
                warehouse_dir,
                "--date-format",
                "dd/MM/yyyy",
            )[0]
            == 0
        )
    assert tillhouse("build", warehouse_dir, "--as-of", "2025-08-01")[0] == 0
    assert tillhouse("test", warehouse_dir) == (
        1,
        "unique on dim_customer.customer_id: 1\n13 of 14 tests passed.\n",
    )

    statement = "SELECT DISTINCT recency_days, product_name FROM analytics.customer_features JOIN mart.fact_sales"
    assert (
        tillhouse(
            "sql",
            warehouse_dir,
            f"{statement} USING (customer_id)",
            "--output",
            output_dir,
        )[0]
        == 0
    )
    assert_same_rows(spark.read.parquet(str(output_dir)), [(10, "Tea")])


def test_job_reads_from_and_writes_to_warehouse(tillhouse, landing, tmp_path):
    tillhouse("nightly", landing(), tmp_path)
    assert (
        tillhouse("run", "fact_sales_by_month", tmp_path, f"location={tmp_path}")[0]
        == 0
    )
    _, stdout = tillhouse(
        "sql",
        tmp_path,
        "SELECT month, sum(gross_sales) s FROM mart.fact_sales_by_month GROUP BY 1",
    )
    assert "|2025-07-01|7.50|" in stdout


def test_job_accepts_options(spark, tillhouse, awkward_dir, tmp_path):
    output_dir = tmp_path / "result"
    assert (
        tillhouse(
            "run",
            "top_products_per_store",
            awkward_dir,
            "places=1",
            "--output",
            output_dir,
        )[0]
        == 0
    )
    expected = query(awkward_dir, "FROM $top_products_per_store WHERE sales_rank = 1")
    assert_same_rows(spark.read.parquet(str(output_dir)), expected)
    assert "rfm_scores(as_of)" in tillhouse("list")[1]


@pytest.mark.parametrize(
    "option, message",
    [("colour=red", "no option colour"), ("as_of=soon", "of type date")],
)
def test_invalid_option_is_reported(tillhouse, awkward_dir, option, message):
    with pytest.raises(SystemExit, match=message):
        tillhouse("run", "rfm_scores", awkward_dir, option)


def test_missing_table_is_reported(tillhouse, tmp_path):
    with pytest.raises(SystemExit, match="holds no table sales_transaction_raw"):
        tillhouse("run", "same_store_growth", tmp_path)
    with pytest.raises(SystemExit, match="fact_sales.*cannot be found"):
        tillhouse("sql", tmp_path, "SELECT * FROM mart.fact_sales")


def test_job_fails_on_invalid_input_file(tillhouse, awkward_dir, landing):
    landing_dir = landing(sales=[["T9", "someday"]])
    with pytest.raises(SystemExit, match="bad_date"):
        tillhouse(
            "run",
            "sales_merge",
            awkward_dir,
            f"file={landing_dir}/sales_transaction_raw.tsv",
        )


def test_superseded_lists_all_versions_except_current(tillhouse, landing, tmp_path):
    for _ in range(2):
        tillhouse("load", "stores", landing(), tmp_path)
    superseded_paths = [
        Path(urlparse(line).path)
        for line in tillhouse("superseded", tmp_path)[1].splitlines()
    ]
    assert (
        superseded_paths == sorted(tmp_path.glob("raw/stores_raw/write-*"))[:-1] != []
    )
