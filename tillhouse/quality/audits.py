"""Audits of the keys, lines and transactions that cause discrepancies between reported and booked sales."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    greatest,
    last,
    lit,
    rank,
    row_number,
    struct,
    substring_index,
    when,
)

from tillhouse.functions.measures import (
    line_amount,
    line_gross,
    money_sum,
    money_sum_or_zero,
)
from tillhouse.models.registry import read_star
from tillhouse.models.star import DIMENSION_KEYS, StarSchema
from tillhouse.operators.groups import split_hot_keys
from tillhouse.sources.tables import read_sales

_TRANSACTION_KEY = "transaction_id"
# Columns that should be identical across all lines of a transaction.
_HEADER_COLUMNS = ("transaction_date", "customer_id", "store_id")


def union_dimension_keys(star: StarSchema) -> DataFrame:
    """Union the rows of all three dimensions as ``key`` (the key column name), ``id`` and ``listed`` (always 1)."""
    key_dfs = (
        star.dimension(key).select(lit(key), key, lit(1)) for key in DIMENSION_KEYS
    )
    return reduce(DataFrame.union, key_dfs).toDF("key", "id", "listed")


def audit_keys(star: StarSchema) -> DataFrame:
    """Return foreign keys in sales that do not match exactly one dimension row, with line counts and gross sales."""
    sales_lines = star.sales.withColumns({"gross": line_gross(), "lines": lit(1)})
    key_stats = (
        sales_lines.unpivot(["gross", "lines"], DIMENSION_KEYS, "key", "id")
        .unionByName(
            union_dimension_keys(star).filter(col("id").isNotNull()),
            allowMissingColumns=True,
        )
        .groupBy("key", "id")
        .agg(
            count("listed").alias("dimension_rows"),
            count("lines").alias("sale_line_count"),
            money_sum("gross").alias("gross_sales"),
        )
    )
    dimension_rows = col("dimension_rows")
    problem = (
        when(col("id").isNull(), "null_id")
        .when(dimension_rows == 0, "unknown")
        .otherwise("repeated")
    )
    return key_stats.filter(
        (col("sale_line_count") > 0) & (dimension_rows != 1)
    ).select(
        substring_index("key", "_", 1).alias("dimension"),
        "id",
        problem.alias("problem"),
        "dimension_rows",
        "sale_line_count",
        "gross_sales",
    )


def reconcile_days(star: StarSchema) -> DataFrame:
    """Reconcile daily totals: booked amounts - lines with null or zero quantity + join fan-out = reported sales."""
    gross = col("gross_sales")
    multiplicity = col("copies")
    return (
        star.lines(*DIMENSION_KEYS)
        .groupBy(col("transaction_date").alias("date"))
        .agg(
            count("*").alias("raw_lines"),
            F.sum(multiplicity).alias("fact_lines"),
            money_sum_or_zero(coalesce(gross, line_amount())).alias("booked_total"),
            money_sum_or_zero(when(gross.isNull(), line_amount())).alias(
                "dropped_total"
            ),
            money_sum_or_zero(when(multiplicity > 1, gross * (multiplicity - 1))).alias(
                "multiplied_total"
            ),
            money_sum_or_zero(gross * multiplicity).alias("reported_total"),
        )
    )


def _find_suspect_lines(lines: DataFrame) -> DataFrame:
    """Return duplicate lines and lines of transactions with inconsistent headers, with a ``receipt_lines`` count."""
    ordered_window = Window.partitionBy(_TRANSACTION_KEY).orderBy(
        *_HEADER_COLUMNS, *lines.drop(_TRANSACTION_KEY, *_HEADER_COLUMNS).columns
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header = struct(*_HEADER_COLUMNS)
    flagged = lines.select(
        _TRANSACTION_KEY,
        *_HEADER_COLUMNS,
        count("*").over(full_window).alias("receipt_lines"),
        # Identical lines share a rank, so row_number exceeds rank for all but the first.
        (row_number().over(ordered_window) > rank().over(ordered_window))
        .cast("long")
        .alias("surplus_lines"),
        (first(header).over(full_window) != last(header).over(full_window)).alias(
            "second_head"
        ),
    )
    return flagged.filter((col("surplus_lines") > 0) | col("second_head"))


def find_conflicts(sales: DataFrame) -> DataFrame:
    """Return transactions with duplicate lines or with more than one date, customer or store.

    Lines are shuffled once by transaction id, and only suspect lines reach the three distinct counts, which
    expand every input row. Hot keys (transactions too large for one task) are grouped by all columns instead,
    which spreads them across many tasks.
    """
    lines = sales.filter(col(_TRANSACTION_KEY).isNotNull()).select(
        _TRANSACTION_KEY,
        *_HEADER_COLUMNS,
        *sales.drop(_TRANSACTION_KEY, *_HEADER_COLUMNS).columns,
    )
    regular_df, hot_df = split_hot_keys(lines, _TRANSACTION_KEY)
    hot_line_counts = (
        hot_df.groupBy(*hot_df.columns)
        .count()
        .withColumn("surplus_lines", col("count") - 1)
    )
    transactions = (
        _find_suspect_lines(regular_df)
        .unionByName(hot_line_counts, allowMissingColumns=True)
        .groupBy(_TRANSACTION_KEY)
        .agg(
            coalesce(F.max("receipt_lines"), F.sum("count")).alias("line_count"),
            F.sum("surplus_lines").alias("surplus_lines"),
            count_distinct("transaction_date").alias("date_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("store_id").alias("store_count"),
        )
    )
    max_distinct_count = greatest("date_count", "customer_count", "store_count")
    return transactions.filter((col("surplus_lines") > 0) | (max_distinct_count > 1))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, unmatched and duplicate dimension keys, which cause missing attributes or join fan-out.

    Returns one row per dimension and id in sales that does not match exactly one dimension row, with the
    affected line count and gross sales. Each line is counted once, before fan-out.
    """
    return audit_keys(read_star(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported sales with booked amounts for each day.

    Returns one row per date, including the null date. ``booked_total`` minus ``dropped_total`` (lines with null or
    zero quantity) plus ``multiplied_total`` (duplicate dimension keys) equals ``reported_total`` to the cent.
    """
    return reconcile_days(read_star(spark, data_dir))


def transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that distort order counts and sales.

    Returns one row per transaction id that has exact duplicate lines or spans multiple dates, customers or
    stores. A null alongside a single non-null value is not a conflict.
    """
    return find_conflicts(read_sales(spark, data_dir))
