"""Test parsing of raw cell strings into typed values. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support import make_df
from tillhouse.functions.cells import (
    NULL_TOKENS,
    as_date,
    as_number,
    as_text,
    to_exact_int,
    line_total,
)


def parse_cells(spark, parser, cells):
    df = make_df(spark, [(cell,) for cell in cells], "cell string")
    return dict(df.select("cell", parser(col("cell"))).collect())


def test_only_exact_null_tokens_parse_to_null(spark):
    texts = ["none", "NA ", " ", "Null", "n/a\n", "007"]
    assert len(set(NULL_TOKENS)) == 19
    assert parse_cells(spark, as_text, [*NULL_TOKENS, *texts]) == dict.fromkeys(
        NULL_TOKENS
    ) | dict(zip(texts, texts))


def test_parses_valid_numbers(spark):
    cases = {
        "12.75": "12.75",
        "+7.25": "7.25",
        "  3 ": "3",
        "12.": "12",
        "-.5": "-0.5",
        "1e3": "1000",
        "1.E-2": "0.01",
        "0.00000000005": "1e-10",
        "-0.00000000005": "-1e-10",
        "0.000000000049": "0",
        "0" * 50 + "1": "1",
        "1." + "0" * 60 + "1": "1",
        "9" * 28: "9" * 28,
        "0e99": "0",
        "1e-99": "0",
        "1e-99999999999": "0",
    }
    assert parse_cells(spark, as_number, cases) == {
        cell: Decimal(value) for cell, value in cases.items()
    }


def test_invalid_numbers_parse_to_null(spark):
    cells = [
        "abc",
        "1,200",
        "1.5d",
        "2f",
        "Infinity",
        "NaN",
        "-",
        ".",
        "e3",
        "1e",
        "1 2",
        "\t1",
        "1\n",
        "0x10",
        "",
    ]
    cells += ["\u0661", "1e28", "1e99999999999", "9" * 28 + ".99999999995"]
    assert parse_cells(spark, as_number, cells) == dict.fromkeys(cells)


def test_to_exact_int_accepts_only_integers_in_int32_range(spark):
    expected = {
        "2.0": 2,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "2.00000000001": 2,
    }
    expected |= dict.fromkeys(["2.5", "-0.1", "2147483648", "2147483647.5", "1e20"])
    assert (
        parse_cells(spark, lambda cell: to_exact_int(as_number(cell)), expected)
        == expected
    )


def test_as_date_drops_time_without_timezone_conversion(spark):
    cells = [
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29T23:00:00-11:00",
        "2024-02-29 ",
        "2024-02-29 a\nb",
    ]
    assert parse_cells(spark, as_date, cells) == dict.fromkeys(cells, date(2024, 2, 29))


def test_invalid_dates_parse_to_null(spark):
    cells = [
        "2023-02-29",
        "2024-13-01",
        "2024",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01x",
        "2024-01-01\n",
        "0000-01-01",
    ]
    assert parse_cells(spark, as_date, cells) == dict.fromkeys(cells)


def test_line_total_preserves_ten_decimal_places(spark):
    expected = {
        "1.1": Decimal("3.3"),
        "0.0000000001": Decimal("3e-10"),
        "1e27": Decimal("3e27"),
        "4e27": None,
    }
    assert (
        parse_cells(spark, lambda cell: line_total(lit(3), as_number(cell)), expected)
        == expected
    )


def test_line_total_preserves_scale_with_18_integer_digits(spark):
    expected = {
        f"{integer_part}.1234567891": Decimal(f"{3 * integer_part}.3703703673")
        for integer_part in (10**17, -(10**17))
    }
    assert (
        parse_cells(spark, lambda cell: line_total(lit(3), as_number(cell)), expected)
        == expected
    )
