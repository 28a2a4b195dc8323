"""Convert record fields into typed columns. Shared by all load types.

Each step is a separate projection. In a single nested expression, a field would be extracted and unquoted
again every time a later step references it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, when

from tillhouse.functions.cells import (
    NULL_TOKENS,
    as_date,
    as_number,
    as_text,
    to_exact_int,
    line_total,
)
from tillhouse.functions.records import unquote

DATE_COLUMNS = ("signup_date", "transaction_date")
NUMBER_COLUMNS = ("price", "quantity", "unit_price", "total_price")

BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"
TOTAL_OVERFLOW = "total_overflow"


def extract_fields(
    records_df: DataFrame, positions: Mapping[str, Column | int]
) -> DataFrame:
    """Extract and unquote the given positions of the ``fields`` array into columns. Missing fields become null."""
    quoted_df = records_df.withColumns(
        {name: get("fields", position) for name, position in positions.items()}
    )
    return quoted_df.withColumns({name: unquote(col(name)) for name in positions}).drop(
        "fields"
    )


def replace_null_tokens(
    records_df: DataFrame,
    columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace null tokens with nulls in the given string columns."""
    return records_df.withColumns(
        {name: as_text(col(name), null_tokens) for name in columns}
    )


def cast_columns(
    records_df: DataFrame, priced_by_unit: Column, date_format: str | None = None
) -> DataFrame:
    """Cast the date and numeric columns in ``records_df``, recording errors in ``fault`` where it is still null.

    Null tokens must already be replaced. A non-numeric value becomes null, whereas an unparseable date
    or a fractional or out-of-range quantity is an error. Where ``priced_by_unit`` is true, the total is quantity
    times ``unit_price``; otherwise the unit price is ignored, even if the total is null.
    """
    date_columns = [name for name in DATE_COLUMNS if name in records_df.columns]
    number_columns = [name for name in NUMBER_COLUMNS if name in records_df.columns]
    parsed_df = records_df.withColumns(
        {f"has_{name}": col(name).isNotNull() for name in date_columns}
        | {name: as_date(col(name), date_format) for name in date_columns}
        | {name: as_number(col(name)) for name in number_columns}
    )

    typed_columns = {}
    errors = [
        when(col(f"has_{name}") & col(name).isNull(), BAD_DATE) for name in date_columns
    ]
    if "quantity" in number_columns:
        typed_columns["quantity"] = to_exact_int(col("quantity"))
        errors.append(
            when(
                col("quantity").isNotNull() & typed_columns["quantity"].isNull(),
                BAD_QUANTITY,
            )
        )
    if "unit_price" in number_columns:
        derived_total = line_total(typed_columns["quantity"], col("unit_price"))
        typed_columns["total_price"] = when(priced_by_unit, derived_total).otherwise(
            col("total_price")
        )
        typed_columns["unit_price"] = when(priced_by_unit, col("unit_price"))
    return parsed_df.withColumns(
        {**typed_columns, "fault": coalesce("fault", *errors)}
    ).select(*records_df.columns)


def total_overflows() -> Column:
    """Check whether quantity times unit price overflowed ``total_price``. Apply after :func:`cast_columns`."""
    return (
        col("unit_price").isNotNull()
        & col("quantity").isNotNull()
        & col("total_price").isNull()
    )
