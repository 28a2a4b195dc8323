"""Monthly and rolling-window sales reports.

For period-over-period comparisons, each total is exploded to the later periods that need it and then
re-aggregated. This scans the sales once and needs no special handling for missing periods.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.measures import (
    TOTAL_MONEY,
    growth_rate,
    money_sum,
    money_sum_or_zero,
    month_start,
)
from tillhouse.models.registry import read_star, evaluate_star_view
from tillhouse.models.star import CUSTOMER, DIMENSION_KEYS, StarSchema, fact_sales_sum
from tillhouse.reports.lines import (
    filter_gross_lines,
    filter_not_null,
    filter_purchases,
)
from tillhouse.sources.tables import read_sales
from tillhouse.sources.warehouse import Warehouse

MONTHLY_KPI_TABLE = "analytics.monthly_sales_kpi"

_WEEK, _FOUR_WEEKS, _LONGEST_MONTH = 7, 28, 31


def _shift_months_forward(totals_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Duplicate each row once per lag, adding the lag to ``month`` and storing it in ``age``."""
    return totals_df.withColumn("age", explode(lit(list(lags)))).withColumn(
        "month", add_months("month", "age")
    )


def _value_at_lag(column: str, lag: int) -> Column:
    return F.max(when(col("age") == lag, col(column)))


def compute_monthly_kpis(star: StarSchema) -> DataFrame:
    """Compute the daily KPIs at monthly grain, with month-over-month and year-over-year sales growth."""
    sales_df = filter_not_null(star.sales, "transaction_date").withColumn(
        "transaction_date", month_start()
    )
    monthly_df = evaluate_star_view(
        "daily_sales_kpi", replace(star, sales=sales_df)
    ).withColumnRenamed("date", "month")
    current_sales = _value_at_lag("total_sales", 0)
    growth_df = (
        _shift_months_forward(monthly_df, (0, 1, 12))
        .groupBy("month")
        .agg(
            *(
                _value_at_lag(name, 0).alias(name)
                for name in monthly_df.drop("month").columns
            ),
            growth_rate(current_sales, _value_at_lag("total_sales", 1)).alias(
                "mom_growth"
            ),
            growth_rate(current_sales, _value_at_lag("total_sales", 12)).alias(
                "yoy_growth"
            ),
        )
    )
    return filter_not_null(growth_df, "unique_customers")


def compute_rolling_kpis(star: StarSchema) -> DataFrame:
    """Compute 7-day, 28-day and month-to-date sales and 28-day active customers for each day with sales.

    Customer counts are exact without a distinct count per window. A visit marks its customer as active
    for 28 days or until their next visit, so at most one visit per customer counts toward any given day.
    """
    visits_df = (
        filter_not_null(star.lines(*DIMENSION_KEYS), "transaction_date")
        .groupBy(CUSTOMER, col("transaction_date").alias("day"))
        .agg(fact_sales_sum().alias("sales"))
    )
    days_to_next_visit = datediff(
        lead("day").over(Window.partitionBy(CUSTOMER).orderBy("day")), "day"
    )
    daily_df = (
        visits_df.withColumn("in_force", least(days_to_next_visit, lit(_FOUR_WEEKS)))
        .groupBy("day", "in_force")
        .agg(money_sum("sales").alias("sales"), count(CUSTOMER).alias("customers"))
    )
    lag_days, sales = col("age"), col("sales")
    return (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(_LONGEST_MONTH - 1))))
        .withColumn("date", date_add("day", lag_days))
        .groupBy("date")
        .agg(
            money_sum(when(lag_days < _WEEK, sales)).alias("sales_7d"),
            money_sum(when(lag_days < _FOUR_WEEKS, sales)).alias("sales_28d"),
            money_sum(when(lag_days < dayofmonth("date"), sales)).alias("sales_mtd"),
            F.sum(when(lag_days < col("in_force"), col("customers"))).alias(
                "customers_28d"
            ),
            bool_or(lag_days == 0).alias("is_sales_day"),
        )
        .filter("is_sales_day")
        .drop("is_sales_day")
    )


def compute_like_for_like_growth(sales_df: DataFrame) -> DataFrame:
    """Compute year-over-year same-store growth per month, plus sales gained and lost from non-comparable stores."""
    store_monthly_df = (
        filter_gross_lines(sales_df, "store_id", "transaction_date")
        .groupBy("store_id", month_start().alias("month"))
        .agg(money_sum("amount").alias("sales"))
    )
    yoy_df = (
        _shift_months_forward(store_monthly_df, (0, 12))
        .groupBy("store_id", "month")
        .agg(
            _value_at_lag("sales", 0).alias("current"),
            _value_at_lag("sales", 12).alias("prior"),
        )
    )
    current, prior = col("current"), col("prior")
    is_comparable = current.isNotNull() & prior.isNotNull()
    current_sales = money_sum(when(is_comparable, current))
    prior_sales = money_sum(when(is_comparable, prior))
    monthly_df = yoy_df.groupBy("month").agg(
        count_if(is_comparable).alias("comparable_stores"),
        current_sales.alias("current_sales"),
        prior_sales.alias("prior_sales"),
        growth_rate(current_sales, prior_sales).alias("growth"),
        money_sum_or_zero(when(~is_comparable, current)).alias("gained_sales"),
        money_sum_or_zero(when(~is_comparable, prior)).alias("lost_sales"),
    )
    return monthly_df.filter(col("comparable_stores") > 0)


def compute_monthly_sales_bridge(sales_df: DataFrame) -> DataFrame:
    """Compute the price-volume bridge between consecutive months that both have purchases.

    For a product sold in both months, the volume effect is the change in units at the prior average price,
    truncated to cents, and the price effect is the remainder. Other products count as gained or lost. The bridge
    reconciles to the cent: ``prior_sales + volume_effect + price_effect + gained_sales - lost_sales = current_sales``.
    """
    product_monthly_df = (
        filter_purchases(sales_df, "product_id", "transaction_date", "total_price")
        .groupBy("product_id", month_start().alias("month"))
        .agg(money_sum("amount").alias("sales"), F.sum("quantity").alias("units"))
    )
    prior_units = _value_at_lag("units", 1)
    numerator_cents = (
        _value_at_lag("sales", 1) * 100 * (_value_at_lag("units", 0) - prior_units)
    )
    volume_effect = (
        (numerator_cents - numerator_cents % prior_units) / prior_units / 100
    ).cast(TOTAL_MONEY)
    mom_df = (
        _shift_months_forward(product_monthly_df, (0, 1))
        .groupBy("product_id", "month")
        .agg(
            _value_at_lag("sales", 0).alias("current"),
            _value_at_lag("sales", 1).alias("prior"),
            volume_effect.alias("volume"),
        )
    )
    current, prior = col("current"), col("prior")
    monthly_df = mom_df.groupBy("month").agg(
        money_sum(prior).alias("prior_sales"),
        money_sum_or_zero("volume").alias("volume_effect"),
        money_sum_or_zero(current - prior - col("volume")).alias("price_effect"),
        money_sum_or_zero(when(prior.isNull(), current)).alias("gained_sales"),
        money_sum_or_zero(when(current.isNull(), prior)).alias("lost_sales"),
        money_sum(current).alias("current_sales"),
    )
    return filter_not_null(monthly_df, "prior_sales", "current_sales")


def monthly_sales_kpi(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite and return ``analytics.monthly_sales_kpi``, which holds monthly KPIs and growth rates.

    Sales with a null date are excluded. Distinct customers and transactions are counted over the whole month.
    Growth is null unless the comparison month had positive sales.
    """
    return Warehouse(spark, location).replace_table(
        MONTHLY_KPI_TABLE, compute_monthly_kpis(read_star(spark, data_dir))
    )


def rolling_sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling sales and active customers for each day with sales.

    The 7-day, 28-day and month-to-date windows include the current day. They span calendar days, so a day
    without sales counts toward the window length but has no output row.
    """
    return compute_rolling_kpis(read_star(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year growth, excluding the effect of store openings and closures.

    Returns one row per month with at least one comparable store, i.e. one with sales both in that month and twelve
    months earlier. Only comparable stores count toward ``growth``; other stores' sales are reported as gained or lost.
    """
    return compute_like_for_like_growth(read_sales(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in sales into volume, price, and gained or lost products.

    Returns one row per month where both it and the previous month have purchases. Product returns are excluded.
    """
    return compute_monthly_sales_bridge(read_sales(spark, data_dir))
