"""Sales line filters shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.measures import line_amount
from tillhouse.schemas import WALK_IN_CUSTOMER


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_gross_lines(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Keep lines that contribute to gross sales, including returns, and add their ``amount`` to the cent."""
    return (
        filter_not_null(sales, "total_price", *required_columns)
        .filter(col("quantity") != 0)
        .withColumn("amount", line_amount())
    )


def filter_purchases(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Keep lines with a positive quantity and add their ``amount`` to the cent."""
    return (
        filter_not_null(sales, *required_columns)
        .filter(col("quantity") > 0)
        .withColumn("amount", line_amount())
    )


def filter_identified_purchases(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Keep purchases that have a date and a customer id, excluding the anonymous walk-in customer."""
    return filter_purchases(sales, "transaction_date", *required_columns).filter(
        col("customer_id") != WALK_IN_CUSTOMER
    )
