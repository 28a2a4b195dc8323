"""Merges, restatements and rebuilds are idempotent and rewrite only the affected data.

All customer records and invalid files here are synthetic.
"""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    make_sale,
    get_sample_dir,
    write_tables,
    write_tsv,
)
from tillhouse.ingest.datasets import SALES
from tillhouse.models.registry import read_star
from tillhouse.plans.history import customer_features_backfill, month_starts
from tillhouse.plans.keyed_star import load_keyed_star, count_member_usage
from tillhouse.plans.merges import customer_refresh_diff, customer_upsert, sales_merge
from tillhouse.plans.monthly_fact import (
    MONTHLY_FACT_TABLE,
    fact_sales_by_month,
    write_monthly_fact,
)
from tillhouse.plans.restatement import kpi_restatement
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import Warehouse

EXISTING_SALES = [
    make_sale("old", "2025-01-10"),
    make_sale("moves", "2025-02-10"),
    make_sale("moves", None),
    make_sale(None, "2025-03-10"),
]
CUSTOMER = ("C1", "Ana", "f", "Bandung", None)


def make_file_row(transaction_id, transaction_date, quantity="1"):
    return (
        transaction_id,
        transaction_date,
        "C1",
        "P1",
        "S1",
        quantity,
        None,
        "10",
        None,
    )


@pytest.fixture
def moving_receipt(tmp_path):
    file_rows = [
        make_file_row("moves", "2025-03-11"),
        make_file_row("new", "2025-04-01"),
        make_file_row("NULL", "2025-01-10"),
    ]
    return write_tables(
        tmp_path / "data",
        {"sales_transaction_raw": EXISTING_SALES, "sales_file": file_rows},
    )


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "tables")


def test_merge_rewrites_only_affected_partitions(spark, moving_receipt, location):
    merged_df = sales_merge(spark, moving_receipt, location).select(
        "transaction_id", "action"
    )
    assert_same_rows(
        merged_df,
        [("old", "kept"), (None, "kept"), ("moves", "replaced"), ("new", "inserted")],
    )
    partition_paths = StoredTable(spark, f"{location}/merged/sales").folders()
    from_first_write = {
        month: "write-000001" in path for month, path in partition_paths.items()
    }
    assert from_first_write == {
        "2025-01-01": True,
        "2025-03-01": False,
        "2025-04-01": False,
    }
    assert_same_rows(
        StoredTable(spark, f"{location}/merged/sales_without_id").read(),
        [make_sale(None)],
    )


@pytest.mark.parametrize("merge", [customer_upsert, sales_merge])
def test_merge_is_idempotent(spark, awkward_dir, location, merge):
    first_run_df = merge(spark, awkward_dir, location)
    assert_same_rows(
        merge(spark, awkward_dir, location).drop("action"), first_run_df.drop("action")
    )


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, moving_receipt, location, monkeypatch
):
    original_create_text = Folder.create_text

    def fail_on_second_commit(folder, name, text):
        if name.endswith("2.json"):
            raise OSError("stopped")
        return original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", fail_on_second_commit)
        sales_merge(spark, moving_receipt, location)
    assert_same_rows(
        StoredTable(spark, f"{location}/merged/sales").read().drop("action"),
        EXISTING_SALES,
    )
    assert_same_rows(
        sales_merge(spark, moving_receipt, location), sales_merge(spark, moving_receipt)
    )


def test_rejected_file_leaves_data_unchanged(spark, tmp_path):
    tables = {
        "sales_transaction_raw": EXISTING_SALES,
        "sales_file": [
            make_file_row("new", "2025-04-01"),
            make_file_row(None, "2025-04-01", quantity="0.5"),
        ],
        "customers_raw": [CUSTOMER],
        "customers_file": [("C2", "Bo", None, None, "2025-02-30")],
    }
    input_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        sales_merge(spark, input_dir), [(*sale, "kept") for sale in EXISTING_SALES]
    )
    assert_same_rows(customer_upsert(spark, input_dir), [(*CUSTOMER, "kept")])
    assert [row.restated for row in kpi_restatement(spark, input_dir).collect()] == [
        False
    ] * 4
    assert customer_refresh_diff(spark, input_dir).isEmpty()


def test_restatement_drops_empty_days_and_is_idempotent(
    spark, moving_receipt, location
):
    first_run_df = kpi_restatement(spark, moving_receipt, location)
    restated_by_date = {
        row.date.isoformat(): row.restated for row in first_run_df.collect()
    }
    assert restated_by_date == {
        "2025-01-10": False,
        "2025-03-10": False,
        "2025-03-11": True,
        "2025-04-01": True,
    }
    assert_same_rows(kpi_restatement(spark, moving_receipt, location), first_run_df)


def test_restatement_does_not_recompute_unaffected_days(
    spark, moving_receipt, location, tmp_path
):
    before_df = kpi_restatement(spark, moving_receipt, location).filter(
        "date = '2025-01-10'"
    )
    modified_tables = {
        "sales_transaction_raw": [make_sale(total="999")],
        "sales_file": [make_file_row("newer", "2025-04-02")],
    }
    after_df = kpi_restatement(
        spark, write_tables(tmp_path / "next", modified_tables), location
    )
    assert_same_rows(after_df.filter("date = '2025-01-10'"), before_df)


def test_restatement_catches_up_on_missed_merges(
    spark, moving_receipt, location, tmp_path
):
    def write_sales_file(sale_date):
        return write_tsv(
            tmp_path / f"{sale_date}.tsv",
            SALES.schema.names,
            [["old", sale_date, "C1", "P1", "S1", "1", "10"]],
        )

    kpi_restatement(spark, moving_receipt, location)
    sales_merge(spark, moving_receipt, location, write_sales_file("2025-05-01"))
    kpis_df = kpi_restatement(
        spark, moving_receipt, location, write_sales_file("2025-06-01")
    )
    assert sorted(row.date.month for row in kpis_df.collect()) == [3, 3, 4, 6]


def test_monthly_fact_writes_one_file_per_month_regardless_of_input_partitioning(
    spark, location
):
    star = read_star(spark, get_sample_dir("sf0.001"))
    fact_df = write_monthly_fact(
        Warehouse(spark, location), replace(star, sales=star.sales.repartition(16))
    )
    assert (
        len(list(Path(location).rglob("*.parquet")))
        == fact_df.select("month").distinct().count()
    )


@pytest.mark.parametrize(
    "month, label", [(date(2025, 2, 20), "2025-02-01"), (None, "undated")]
)
def test_monthly_fact_rebuild_overwrites_only_target_partition(
    spark, moving_receipt, location, tmp_path, month, label
):
    storage = Warehouse(spark, location).storage(MONTHLY_FACT_TABLE)
    fact_sales_by_month(spark, moving_receipt, location=location)
    paths_before = storage.folders()
    doubled_sales_dir = write_tables(
        tmp_path / "next", {"sales_transaction_raw": EXISTING_SALES * 2}
    )
    summary_df = fact_sales_by_month(spark, doubled_sales_dir, month, location)
    assert sorted(row.row_count for row in summary_df.collect()) == [1, 1, 1, 2]
    assert [
        partition
        for partition, path in storage.folders().items()
        if paths_before[partition] != path
    ] == [label]
    assert spark.table(MONTHLY_FACT_TABLE).filter(f"month = '{label}'").count() == 2


def test_single_month_backfill_replaces_only_that_month(spark, location, tmp_path):
    def write_inputs(dir_name, sales):
        return write_tables(
            tmp_path / dir_name,
            {"sales_transaction_raw": sales, "customers_raw": [CUSTOMER]},
        )

    february, march, april = month_starts(date(2025, 2, 1), date(2025, 4, 1))
    customer_features_backfill(
        spark, write_inputs("first", EXISTING_SALES), february, april, location
    )
    features_df = customer_features_backfill(
        spark, write_inputs("next", EXISTING_SALES * 2), march, march, location
    )
    expected = [(february, 1, 10), (march, 2, 40), (april, 2, 30)]
    assert_same_rows(features_df.select("as_of", "frequency", "monetary"), expected)
    with pytest.raises(ValueError):
        month_starts(date(2025, 2, 2), april)


def test_reloads_preserve_surrogate_keys_without_orphaning_or_duplicating_sales(
    spark, location
):
    def run_load(load_number, listed_store_ids, sale_store_ids):
        raw_tables = {table: make_df(spark, [], table) for table in RAW_TABLES}
        raw_tables["stores_raw"] = make_df(
            spark,
            [(store, f"as of {load_number}", None, None) for store in listed_store_ids],
            "stores_raw",
        )
        raw_tables[SALES.table] = make_df(
            spark, [make_sale(store=store) for store in sale_store_ids], SALES.table
        )
        load_keyed_star(Warehouse(spark, location), raw_tables, load_number)

    run_load(1, ["b", "b", "c"], ["Z"])
    for _ in range(2):
        run_load(2, ["a", "b", "b", None], ["b", "c", None])
    warehouse = Warehouse(spark, location)
    members = [
        (None, 1, "no_id", 1),
        ("Z", 1, "inferred", 0),
        ("b", 1, "listed", 1),
        ("c", 1, "retired", 1),
    ]
    expected = [
        ("store", key, *member)
        for key, member in enumerate([*members, ("a", 2, "listed", 0)])
    ]
    assert_same_rows(
        count_member_usage(warehouse).filter("dimension = 'store'"), expected
    )
    store_names = dict(
        warehouse.table("keyed.dim_store").select("id", "store_name").collect()
    )
    assert (store_names["b"], store_names["c"], store_names["Z"]) == (
        "as of 2",
        "as of 1",
        None,
    )
