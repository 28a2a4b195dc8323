"""Money, ratio and calendar expressions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, when

# Staging and the fact table store line amounts in the narrower type, and fail on overflow.
LINE_MONEY = "decimal(18,2)"
TOTAL_MONEY = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_amount() -> Column:
    """Return a sales line's ``total_price`` rounded to two decimal places, with ties away from zero."""
    return col("total_price").cast(TOTAL_MONEY)


def line_gross(money_type: str = TOTAL_MONEY) -> Column:
    """Return a line's gross sales amount as ``money_type``, or null if its quantity is null or 0."""
    return when(col("quantity") != 0, col("total_price").cast(money_type))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, returning null if all are null."""
    return F.sum(amount).cast(TOTAL_MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null unless the denominator is positive."""
    denominator = _to_column(denominator)
    return when(
        denominator > 0,
        _to_column(numerator).cast("double") / denominator.cast("double"),
    )


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current``, or null unless ``previous`` is positive."""
    return safe_divide(_to_column(current) - _to_column(previous), previous)


def month_start(date_col: Column | str = "transaction_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
