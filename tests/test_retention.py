"""Tests for expiring superseded data and erasing customers. All customer data is synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, reset_catalog, make_df
from tillhouse.cli import main
from tillhouse.plans.erasure import ErasureIncomplete, erase_customers
from tillhouse.plans.expiry import expire_replaced, superseded_folders
from tillhouse.plans.nightly import run_nightly_pipeline
from tillhouse.sources.warehouse import Warehouse

AS_OF = date(2025, 8, 1)
CUSTOMERS = [["C1", "Ana"], ["C1", "Anna"], ["C2", "Bo"]]
SALES = [
    [f"T{i}", "2025-07-01", customer_id, "P1", "S1", "1", "5"]
    for i, customer_id in enumerate(["C1", "C2", "c1", ""])
]


@pytest.fixture
def built(spark, landing, tmp_path):
    files = landing(customers=CUSTOMERS, sales=SALES)
    return run_nightly_pipeline(
        spark, files, str(tmp_path / "the warehouse"), AS_OF, run_tests=False
    ).warehouse


def ids(spark, *values):
    return make_df(spark, [(value,) for value in values], "customer_id string")


def unreachable(*args):
    raise OSError("storage is unreachable")


def test_expiry_deletes_only_superseded_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert expire_replaced(warehouse).isEmpty()
    for row_count in (5, 3, 2):
        Warehouse(spark, str(tmp_path)).replace_table(
            "raw.numbers", spark.range(row_count)
        )
    unmanaged_file = tmp_path / "raw/numbers/note.txt"
    unmanaged_file.write_text("put here by hand")

    assert_same_rows(expire_replaced(warehouse), [("raw", "numbers", 8, 2, 2)])
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(expire_replaced(warehouse), [("raw", "numbers", 0, 2, 2)])
    assert sorted(tmp_path.rglob("*")) == files and unmanaged_file in files
    assert_same_rows(spark.table("raw.numbers"), [(0,), (1,)])


def test_expiry_skips_in_progress_write_and_completes_interrupted_write(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_table("raw.numbers", spark.range(1))
    assert (
        warehouse.replace_table(
            "raw.numbers", spark.range(2), check=lambda: expire_replaced(warehouse)
        ).count()
        == 2
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_point", unreachable)
        warehouse.replace_table("raw.numbers", spark.range(4))
    assert_same_rows(expire_replaced(warehouse), [("raw", "numbers", 3, 4, 4)])


def test_erasure_removes_customer_from_all_layers_and_files_but_keeps_sales(
    spark, built, tmp_path
):
    expected = [
        *(
            (name, 3, 1, 2, 0, 0)
            for name in (
                "customers_raw",
                "stg_customers",
                "dim_customer",
                "customer_features",
            )
        ),
        *(
            (name, 4, 4, 1, 0, 2)
            for name in ("sales_transaction_raw", "stg_sales_transaction")
        ),
        ("fact_sales", 5, 4, 2, 0, 2),
    ]
    assert_same_rows(
        erase_customers(built, ids(spark, "C1", "C1", None, "C9"), AS_OF), expected
    )
    sales_df = spark.table("raw.sales_transaction_raw").select(
        "transaction_id", "customer_id"
    )
    assert_same_rows(sales_df, [("T0", None), ("T1", "C2"), ("T2", "c1"), ("T3", None)])
    stored_ids_df = spark.read.schema("customer_id string").parquet(
        *map(str, tmp_path.rglob("*.parquet"))
    )
    assert_same_rows(stored_ids_df.distinct(), [("C2",), ("c1",), (None,)])

    raw_files = sorted(tmp_path.glob("*/raw/**/*"))
    rerun_report = erase_customers(built, ids(spark, "C1"), AS_OF)
    assert rerun_report.filter("hits_before > 0 OR rows_before <> rows_after").isEmpty()
    assert sorted(tmp_path.glob("*/raw/**/*")) == raw_files


def test_interrupted_erasure_completes_on_retry_when_no_customers_remain(
    spark, built, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_point", unreachable)
        erase_customers(built, ids(spark, "C1", "C2"), AS_OF)
    assert (
        erase_customers(built, ids(spark, "C1", "C2"), AS_OF)
        .filter("hits_after > 0")
        .isEmpty()
    )
    assert (
        spark.table("analytics.customer_features").isEmpty()
        and spark.table("mart.fact_sales").count() == 4
    )


def test_erasure_fails_if_another_table_references_customer(spark, built):
    built.replace_table("marts.favourites", ids(spark, "C1"))
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_customers(built, ids(spark, "C1"), AS_OF)
    assert exc_info.value.folders == list(
        built.storage("marts.favourites").folders().values()
    )
    with pytest.raises(ValueError, match="must be text"):
        erase_customers(built, spark.range(1).toDF("customer_id"))


def test_erase_command_lists_files_from_previous_runs_without_deleting_them(
    spark, built, tmp_path, capsys
):
    location = shutil.copytree(tmp_path / "the warehouse", tmp_path / "inherited")
    existing_paths = set(location.rglob("*"))
    ids(spark, "C1").write.parquet(str(tmp_path / "ids"))
    reset_catalog(spark)
    assert main(["erase", str(location), str(tmp_path / "ids")]) == 1
    listed_tables = [
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert listed_tables == [
        "customer_features",
        "customers_raw",
        "sales_transaction_raw",
    ]
    assert (
        existing_paths <= set(location.rglob("*"))
        and spark.table("mart.dim_customer").count() == 1
    )
