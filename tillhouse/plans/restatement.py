"""Incrementally restate the stored daily KPI table after late-arriving and corrected sales."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.models.registry import read_star, evaluate_star_view
from tillhouse.models.star import StarSchema
from tillhouse.plans.merges import MERGED_SALES_TABLE, sales_merge, changed_days_table
from tillhouse.session import run_concurrently
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import Warehouse

MERGED_KPI_TABLE = "merged.daily_sales_kpi"


def _compute_kpis(star: StarSchema, restated: bool) -> DataFrame:
    return evaluate_star_view("daily_sales_kpi", star).withColumn(
        "restated", lit(restated)
    )


def start_kpi_table(table: StoredTable, star: StarSchema) -> None:
    """Initialize the table with the pre-merge KPIs for all days, unless it already exists."""
    if not table.exists():
        table.replace(_compute_kpis(star, restated=False), batch_id=0)


def _is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Return a null-safe predicate for membership in ``dates``. Date literals enable file skipping in the scan."""
    literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    predicate = (
        col(column).isNotNull() & expr(f"{column} IN ({literals})")
        if literals
        else lit(False)
    )
    return (predicate | col(column).isNull()) if None in dates else predicate


def restate_days(
    table: StoredTable, star: StarSchema, changed_days: StoredTable
) -> None:
    """Recompute KPIs from the merged sales in ``star`` for the days that changed since the last restatement.

    Only those days are flagged ``restated``, and a day with no remaining lines is deleted. KPIs for all other
    days are unchanged. Distinct counts are not additive, so each day is fully recomputed rather than adjusted
    by a delta. If there is no new merge, this is a no-op and the existing flags are preserved.
    """
    last_restated_merge = table.last_commit().batch_id
    last_merge = changed_days.last_commit().number
    if last_restated_merge == last_merge:
        return
    # Safe to collect: at most one row per calendar day.
    days = [
        row.date
        for row in changed_days.read()
        .filter(col("merge") > last_restated_merge)
        .collect()
    ]
    restated_df = _compute_kpis(
        replace(star, sales=star.sales.filter(_is_in_dates("transaction_date", days))),
        restated=True,
    )
    unchanged_df = (
        table.read()
        .filter(~_is_in_dates("date", days))
        .withColumn("restated", lit(False))
    )
    table.replace(unchanged_df.unionByName(restated_df), batch_id=last_merge)


def kpi_restatement(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file: str | None = None,
) -> DataFrame:
    """Merge the sales file and update the stored daily KPIs, restating only the affected days.

    Returns the full table with those days flagged ``restated``. If a transaction's date changes, both the old
    and new dates are affected. ``sales_merge`` may run on the same ``location`` before or after, with any file.
    """
    warehouse = Warehouse(spark, location)
    star = read_star(spark, data_dir)
    table = warehouse.storage(MERGED_KPI_TABLE)
    steps = [
        partial(sales_merge, spark, data_dir, warehouse.location, file),
        partial(start_kpi_table, table, star),
    ]
    merged_sales, _ = run_concurrently(spark, steps)
    restate_days(
        table,
        replace(star, sales=merged_sales),
        changed_days_table(warehouse.storage(MERGED_SALES_TABLE)),
    )
    return table.read()
