"""Tests for landing folder loads and for encoding and line-ending edge cases. The malformed files are synthetic."""

import gzip
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_sale
from tillhouse.ingest.datasets import SALES, STORES
from tillhouse.ingest.landing import REJECTED_EXPORTS_TABLE, load_landing_folder
from tillhouse.ingest.load import refresh_raw_table
from tillhouse.sources.tsv import FileRefused
from tillhouse.sources.warehouse import Warehouse

HEADER = b"transaction_id\ttransaction_date\tcustomer_id\tproduct_id\tstore_id\tquantity\ttotal_price\ttill_note"
LINE = b"T1\t2025-01-10\tC1\tP1\tS1\t2\t10\t"
REJECTED_FILES = {
    "invalid_utf8": HEADER + b"\n" + LINE + b"\nT2\tsomeday\n" + LINE + b"Caf\xe9",
    "bad_date": HEADER + b"\n" + LINE + b"\nT2\tsomeday\n",
    "broken_quoting": b'"' + HEADER + b"\n" + LINE,
    "missing_columns": b"quantity\n1\n",
    "total_overflow": HEADER.replace(b"total", b"unit")
    + b"\n"
    + LINE.replace(b"\t10\t", b"\t9e27\t"),
    "empty_file": b"\r\n",
}


def test_exports_are_parsed_independently_and_rejections_match_nightly_load(
    spark, tmp_path
):
    unit_price_header = HEADER.replace(b"total_price", b'" Unit_Price"')
    valid_files = {
        "cr": HEADER + b"\r" + LINE + b'"two\rlines"\r',
        "unit price.gz": gzip.compress(
            b"\n" + unit_price_header + b"\r\n" + LINE + b"NA"
        ),
        "header only": b"\xef\xbb\xbf" + HEADER,
    }
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark)
    landing_dir.mkdir()
    for name, content in (valid_files | REJECTED_FILES).items():
        (landing_dir / name).write_bytes(content)
    for _ in range(2):
        sales_df = load_landing_folder(warehouse, str(landing_dir)).drop("file")
        assert_same_rows(
            sales_df,
            [
                (*make_sale(quantity=2), "two\rlines"),
                (*make_sale(quantity=2, total="20"), None),
            ],
        )
    rejections = warehouse.table(REJECTED_EXPORTS_TABLE).collect()
    assert {Path(row.file).name: row.cause for row in rejections} == {
        cause: cause for cause in REJECTED_FILES
    }
    for cause in REJECTED_FILES:
        with pytest.raises(FileRefused, match=f"^{cause}"):
            refresh_raw_table(warehouse, SALES, str(landing_dir / cause))


def test_nightly_load_reads_all_rows_with_cr_line_endings(spark, tmp_path):
    path = tmp_path / "stores.tsv"
    path.write_bytes(
        b"store_id\tstore_name\tcity\tregion\tfloor_area\rS1\ta\tb\tc\t1\rS2\ta\tb\tc\t2\r"
    )
    assert refresh_raw_table(Warehouse(spark), STORES, str(path)).row_count == 2
