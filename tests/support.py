"""Shared test helpers for building small tables and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plain_sql import expand_includes
from tillhouse.schemas import SCHEMAS

FILE_COLUMNS = {
    "customers_file": "customer_id customer_name gender city signup_date",
    "products_file": "product_id product_name category sub_category price",
    "stores_file": "store_id store_name city region floor_area",
    "sales_file": "transaction_id transaction_date customer_id product_id store_id quantity unit_price total_price "
    "till_note",
    "sales_unit_file": "transaction_id transaction_date customer_id product_id store_id quantity unit_price",
}
ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    name: pa.schema([(column, pa.string()) for column in columns.split()])
    for name, columns in FILE_COLUMNS.items()
}
NIGHTLY_FILES = {
    "customers": [["C1", "Ana", "f", "Bandung", "2025-01-01"]],
    "products": [["P1", "Tea", "Drinks", "Hot", "2.5"]],
    "stores": [["S1", "Corner", "Bandung", "West"]],
    "sales": [
        ["T1", "2025-07-01", "C1", "P1", "S1", "2", "5"],
        ["T2", "2025-07-22", "C1", "P1", "S1", "1", "2.5"],
    ],
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reset_catalog(spark: SparkSession) -> None:
    """Drop every database except ``default`` to simulate a new session's catalog."""
    for (database,) in spark.sql("SHOW DATABASES").collect():
        if database != "default":
            spark.sql(f"DROP DATABASE {database} CASCADE")


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not in ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_part_file(data_dir: str, table: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, ARROW_SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tsv(
    path: Path,
    header: Sequence[str],
    rows: Iterable[Sequence],
    line_terminator: str = "\n",
) -> str:
    """Write a TSV file with minimal quoting, as in a spreadsheet export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter="\t", lineterminator=line_terminator).writerows(
            [header, *rows]
        )
    return str(path)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a StructType, a DDL string or the name of an input table."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, to_arrow_schema(schema)), schema)


def make_sale(
    receipt="T1",
    day="2025-01-10",
    customer="C1",
    product="P1",
    store="S1",
    quantity=1,
    total="10",
) -> tuple:
    """Build a row for the raw sales table."""
    return (
        receipt,
        day and date.fromisoformat(day),
        customer,
        product,
        store,
        quantity,
        total and Decimal(total),
    )


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
                if both_floats
                else a == b
            ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in ARROW_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query on ``data_dir`` and return its rows. ``$name`` expands to the named plain SQL statement."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_includes(statement)).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [str(column_type).lower() for column_type in expected.types]
        assert df.dtypes == [
            (name, _SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, types)
        ]
        assert_same_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
