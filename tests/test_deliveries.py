"""Test validation and audits of delivered files against hand-computed results. All files and errors are synthetic."""

from datetime import date, datetime

from tests.support import assert_same_rows, make_sale

BASE_HEADER = (
    "transaction_id\ttransaction_date\tcustomer_id\tproduct_id\tstore_id\tquantity"
)
TOTAL_PRICE_HEADER = f"{BASE_HEADER}\ttotal_price"


def make_delivery_tables(*files):
    """Build both delivery tables from ``(dataset, header, *records)`` tuples. File n arrives on July n."""
    numbered_files = list(enumerate(files, 1))
    return {
        "deliveries": [
            (file_id, dataset, datetime(2025, 7, file_id), header)
            for file_id, (dataset, header, *_) in numbered_files
        ],
        "delivery_records": [
            (file_id, record_no, text)
            for file_id, file in numbered_files
            for record_no, text in enumerate(file[2:], 1)
        ],
    }


def make_sales_line(transaction_date="2025-07-01", quantity="2", prices="10"):
    return f"T1\t{transaction_date}\tNA\tP1\tS1\t{quantity}\t{prices}"


def test_header_check_returns_first_matching_verdict(run):
    cases = {
        ("sales", f" Unit_Price\t{TOTAL_PRICE_HEADER.upper()}\tnote"): (
            "ok",
            "",
            "total_price",
        ),
        ("sales", BASE_HEADER): ("no_price_column", "", None),
        ("stores", "city\tstore_id"): ("missing_columns", "store_name,region", None),
        ("products", "Price"): ("missing_columns", "price", None),
        ("products", "price\tprice"): ("unknown_columns", "", None),
        ("customers", None): ("missing_columns", "signup_date", None),
        ("Sales", TOTAL_PRICE_HEADER): ("unknown_dataset", "", None),
    }
    result_df = run("delivery_header_check", **make_delivery_tables(*cases)).drop(
        "dataset"
    )
    assert_same_rows(
        result_df, [(file_id, *row) for file_id, row in enumerate(cases.values(), 1)]
    )


def test_any_bad_record_rejects_file_and_all_bad_records_are_reported(run):
    records = ["", make_sales_line(quantity="many"), "T2"]
    records += [
        make_sales_line(quantity="2.5"),
        make_sales_line("2025-02-29", "2.5"),
        make_sales_line("x", prices="1\t"),
    ]
    tables = make_delivery_tables(
        ("sales", TOTAL_PRICE_HEADER, *records),
        ("sales", BASE_HEADER, make_sales_line("x")),
        ("sales", TOTAL_PRICE_HEADER),
    )
    expected_reasons = [
        (1, 4, "bad_quantity"),
        (1, 5, "bad_date"),
        (1, 6, "too_many_fields"),
    ]
    assert_same_rows(
        run("delivery_bad_records", **tables).select("file_id", "record_no", "reason"),
        expected_reasons,
    )
    rejected_verdicts = [
        (1, 5, 3, 4, "bad_quantity", False),
        (2, 1, None, None, "no_price_column", False),
    ]
    assert_same_rows(
        run("delivery_verdicts", **tables).drop("dataset"),
        [*rejected_verdicts, (3, 0, 0, None, "ok", True)],
    )


def test_price_column_is_selected_by_header_not_per_record(run):
    tables = make_delivery_tables(
        ("sales", f"{TOTAL_PRICE_HEADER}\tunit_price", make_sales_line(prices="\t3")),
        (
            "sales",
            f"{BASE_HEADER}\tunit_price",
            make_sales_line("2025-07-01 23:00", prices="0.125"),
        ),
        ("sales", TOTAL_PRICE_HEADER, make_sales_line(), make_sales_line("x")),
    )
    parsed_fields = ("T1", date(2025, 7, 1), None, "P1", "S1", 2)
    assert_same_rows(
        run("ingest_sales_deliveries", **tables),
        [(1, 1, *parsed_fields, None), (2, 1, *parsed_fields, 0.25)],
    )


def test_resent_files_do_not_count_as_late_and_rejected_files_do_not_count_as_duplicates(
    run,
):
    valid_file = (
        "sales",
        TOTAL_PRICE_HEADER,
        *[make_sales_line()] * 19,
        make_sales_line("2025-06-21"),
    )
    rejected_file = ("sales", TOTAL_PRICE_HEADER, make_sales_line("x"))
    tables = make_delivery_tables(valid_file, rejected_file, valid_file, rejected_file)
    assert_same_rows(
        run("resent_deliveries", **tables).select("file_id", "original_file_id"),
        [(3, 1)],
    )
    assert_same_rows(run("delivery_lateness", **tables), [("S1", 20, 0.5, 0, 0, 10)])


def test_rejected_file_has_no_refresh_impact(run):
    impact_df = run(
        "refresh_impact",
        [make_sale("old")],
        sales_file=[("new", "2025-02-30", *[None] * 7)],
        stores_raw=[(store, None, None, None) for store in ("stays", "stays", "goes")],
        stores_file=[
            (store, None, None, None, None) for store in ("stays", "comes", "NA", None)
        ],
    )
    expected = [
        ("sales_transaction_raw", "bad_date", 1, 1, 1, 0, 0),
        ("stores_raw", "ok", 3, 4, 1, 1, 1),
    ]
    assert_same_rows(impact_df.filter("file_rows > 0"), expected)


def test_ingest_profile_compares_raw_string_values(run):
    products = [
        (None, None, None, None, price)
        for price in ("2", "2", "2.0", "1,200", "NULL", None)
    ]
    profile_df = run("ingest_profile", products_file=products)
    assert profile_df.count() == 24
    assert_same_rows(
        profile_df.filter("max_length IS NOT NULL"),
        [("products_file", "price", 6, 2, 1, 3, 1, 5)],
    )
