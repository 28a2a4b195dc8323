"""Loading a file overwrites its raw table atomically. The invalid files here are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_sale, write_tsv
from tillhouse.ingest.datasets import CUSTOMERS, PRODUCTS, SALES, STORES
from tillhouse.ingest.load import refresh_raw_table
from tillhouse.sources.tsv import FileRefused
from tillhouse.sources.warehouse import Warehouse

SALES_HEADER = list(SALES.required)
LINE = ["T1", "2025-01-10", "C1", "P1", "S1"]


@pytest.fixture
def load(spark, tmp_path_factory):
    """Return a function that loads a header and rows as a TSV into the test's warehouse and returns the load report."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))

    def load_file(dataset, header, *rows):
        path = write_tsv(
            tmp_path_factory.mktemp("landing") / dataset.file_name, header, rows
        )
        return refresh_raw_table(warehouse, dataset, path)

    return load_file


def test_customer_load_preserves_raw_text_and_duplicates(spark, load):
    row = ["2024-01-01 23:59:59", "007", ' Ana "Jr"\n', "NA"]
    load(
        CUSTOMERS,
        ["signup_date", "customer_id", "customer_name", "city"],
        row,
        row,
        ["", "8"],
    )
    parsed_row = ("007", ' Ana "Jr"\n', None, None, date(2024, 1, 1))
    assert_same_rows(
        spark.table("raw.customers_raw"),
        [parsed_row, parsed_row, ("8", None, None, None, None)],
    )
    assert spark.table("raw.customers_raw").schema == CUSTOMERS.schema


def test_unparseable_price_becomes_null(spark, load):
    report = load(
        PRODUCTS, ["product_id", "price"], ["a", "12.75"], ["b", "1,200"], ["c", "-1"]
    )
    prices_df = spark.table("raw.products_raw").select("product_id", "price")
    assert_same_rows(prices_df, [("a", Decimal("12.75")), ("b", None), ("c", -1)])
    assert (
        report.row_count,
        report.null_counts["price"],
        report.null_counts["category"],
    ) == (3, 1, 3)


def test_store_load_normalizes_header_and_drops_extra_columns(spark, load):
    report = load(
        STORES,
        [" Region", "floor.area", "STORE_ID ", "city", "store_name", "city"],
        ["NA", *"12345"],
    )
    assert_same_rows(spark.table("raw.stores_raw"), [("2", "4", "3", None)])
    assert report.columns == [
        "region",
        "floor.area",
        "store_id",
        "city",
        "store_name",
        "city",
    ]


def test_null_tokens_are_configurable(spark, load):
    load(replace(STORES, null_tokens=("", "-")), STORES.required, ["1", "-", "", "NA"])
    assert_same_rows(spark.table("raw.stores_raw"), [("1", None, None, "NA")])


def test_custom_date_format_is_applied_and_enforced(spark, load):
    day_first_dataset = replace(CUSTOMERS, date_format="dd/MM/yyyy[ HH:mm]")
    load(
        day_first_dataset,
        ["customer_id", "signup_date"],
        ["a", "01/02/2024"],
        ["b", "29/02/2024 23:59"],
        ["c", "N/A"],
    )
    for invalid_date in ("2024-02-01", "30/02/2024"):
        with pytest.raises(FileRefused, match="bad_date"):
            load(day_first_dataset, ["signup_date"], [invalid_date])
    signup_dates_df = spark.table("raw.customers_raw").select("signup_date")
    assert_same_rows(
        signup_dates_df, [(date(2024, 2, 1),), (date(2024, 2, 29),), (None,)]
    )


def test_null_total_is_not_filled_from_unit_price(spark, load):
    load(
        SALES,
        [*SALES_HEADER, "unit_price", "total_price"],
        [*LINE, "2.0", "5", ""],
        [*LINE, "x", "9e27", "7"],
    )
    expected = [make_sale(quantity=2, total=None), make_sale(quantity=None, total="7")]
    assert_same_rows(spark.table("raw.sales_transaction_raw"), expected)


def test_total_is_derived_when_column_is_missing(spark, load):
    load(
        SALES,
        [*SALES_HEADER, "Unit_Price"],
        [*LINE, "3", "1.1"],
        [*LINE, "0", "5"],
        [*LINE, "", "5"],
        [*LINE, "1"],
    )
    totals_df = spark.table("raw.sales_transaction_raw").select(
        "quantity", "total_price"
    )
    assert_same_rows(totals_df, [(3, Decimal("3.3")), (0, 0), (None, None), (1, None)])


def test_load_overwrites_all_existing_rows(spark, load):
    for rows in ([["a", "1"]], [["b", "2"]], [["b", "2"]], []):
        load(PRODUCTS, ["product_id", "price"], *rows)
        assert_same_rows(
            spark.table("raw.products_raw").select("product_id"),
            [row[:1] for row in rows],
        )


@pytest.mark.parametrize(
    "dataset, header, row, message",
    [
        (CUSTOMERS, ["customer_id", "Signup_Date"], [], "missing_columns.*signup_date"),
        (CUSTOMERS, ["signup_date", "card_tier"], [], "unknown_columns.*card_tier"),
        (CUSTOMERS, ["signup_date", "city", "city"], [], "unknown_columns.*city"),
        (CUSTOMERS, ["signup_date"], ["2024-02-30"], "bad_date.*2024-02-30"),
        (PRODUCTS, ["product_id", "Price"], [], "missing_columns.*price"),
        (PRODUCTS, ["price"], ["1", ""], "too_many_fields"),
        (STORES, ["store_id", "store_name"], [], "missing_columns.*city, region"),
        (
            SALES,
            SALES_HEADER[1:] + ["total_price"],
            [],
            "missing_columns.*transaction_id",
        ),
        (SALES, SALES_HEADER, [], "no_price_column.*total_price nor unit_price"),
        (SALES, [*SALES_HEADER, "total_price"], ["T1", "10/01/2025"], "bad_date"),
        (SALES, [*SALES_HEADER, "total_price"], [*LINE, "2.5", "1"], "bad_quantity"),
        (
            SALES,
            [*SALES_HEADER, "total_price"],
            [*LINE, "3000000000", "1"],
            "bad_quantity",
        ),
        (SALES, [*SALES_HEADER, "unit_price"], [*LINE, "10", "1e27"], "total_overflow"),
    ],
)
def test_rejected_file_reports_cause_and_preserves_existing_rows(
    spark, load, dataset, header, row, message
):
    load(dataset, dataset.schema.names, ["old"])
    with pytest.raises(FileRefused, match=message):
        load(dataset, header, row)
    assert [
        stored_row[0] for stored_row in spark.table(f"raw.{dataset.table}").collect()
    ] == ["old"]


def test_missing_file_still_creates_empty_table(spark, tmp_path):
    with pytest.raises(FileRefused, match="missing_file"):
        refresh_raw_table(
            Warehouse(spark, str(tmp_path)), SALES, str(tmp_path / "absent.tsv")
        )
    sales_df = spark.table("raw.sales_transaction_raw")
    assert sales_df.isEmpty() and sales_df.schema == SALES.schema
