"""Parse raw cell strings into nulls, decimals, integer quantities and dates.

Spark's built-in casts are too permissive for ingestion. They accept ``2024`` as a date and ``1.5d`` as a
double, so each cell is validated against the expected format before it is cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    lit,
    replace,
    split,
    substring,
    try_multiply,
    try_to_date,
    when,
)

from tillhouse.schemas import AMOUNT

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MANTISSA = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r" *\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?[0-9]++ *\z"
# Matches a zero mantissa or a huge negative exponent. Casting these directly could fail or hang.
_SCIENTIFIC_ZERO = r"\A *[+-]?[0.]+[eE]|[eE]-0*[1-9][0-9]{5}"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def as_text(cell: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the cell unchanged, or null if it exactly matches a null token."""
    # Spark constant-folds the split. Passing each token as its own literal slows planning noticeably.
    tokens = split(lit("\n".join(null_tokens)), "\n") if null_tokens else array()
    return when(~array_contains(tokens, cell), cell)


def as_number(cell: Column) -> Column:
    """Parse the cell as ``decimal(38,10)``, returning null if it is not numeric or overflows."""
    scientific = when(cell.rlike(_SCIENTIFIC_ZERO), "0").otherwise(cell)
    number = when(cell.rlike(_PLAIN_NUMBER), cell).when(
        cell.rlike(_SCIENTIFIC_NUMBER), scientific
    )
    return number.try_cast(AMOUNT)


def as_date(cell: Column, date_format: str | None = None) -> Column:
    """Parse the cell as a date, dropping any time component. Return null if it is not a valid date.

    Expects ``yyyy-MM-dd`` unless ``date_format`` gives a Spark datetime pattern. The format is never inferred.
    """
    if date_format:
        return try_to_date(cell, date_format)
    return when(cell.rlike(_DATE), substring(cell, 1, 10).try_cast("date"))


def to_exact_int(number: Column) -> Column:
    """Cast a decimal to int, returning null if it is fractional or out of range."""
    int_value = number.try_cast("int")
    return when(int_value == number, int_value)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price as ``decimal(38,10)``, or null on overflow.

    Spark reduces the scale from 10 to 6 when multiplying a 38-digit decimal. Casting the price to a lower precision
    first preserves the scale. A price too large for that cast is multiplied as an unscaled integer, then rescaled.
    """
    unscaled_price = replace(unit_price.cast("string"), lit(".")).try_cast(
        "decimal(38,0)"
    )
    fallback_total = concat(
        try_multiply(unscaled_price, quantity).cast("string"), lit(f"e-{AMOUNT.scale}")
    )
    return coalesce(
        unit_price.try_cast("decimal(27,10)") * quantity,
        fallback_total.try_cast(AMOUNT),
    )
