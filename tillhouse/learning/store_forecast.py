"""Daily sales forecasts for all stores, computed with aggregations instead of fitting one model per store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from tillhouse.defaults import STORE_CUTOFF
from tillhouse.functions.measures import TOTAL_MONEY, line_gross, money_sum_or_zero
from tillhouse.reports.lines import filter_not_null
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales

# Prior odds that a store closes permanently after any given trading day.
_CLOSURE_PRIOR_ODDS = 0.002


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return the ratio of chain-wide sales on each weekday to the average day, starting with Monday."""
    daily_totals = history.groupBy("date").agg(F.sum("sales").alias("sales"))
    weekday_means = dict(
        daily_totals.groupBy(F.weekday("date"))
        .agg(greatest(avg("sales"), lit(0)))
        .collect()
    )
    overall_mean = sum(weekday_means.values()) / max(len(weekday_means), 1)
    return [
        (
            float(weekday_means.get(weekday, overall_mean) / overall_mean)
            if overall_mean
            else 1.0
        )
        for weekday in range(7)
    ]


def forecast_stores(
    sales: DataFrame, cutoff: date, horizon_days: int = 28, half_life_days: int = 56
) -> DataFrame:
    """Return each store's forecast and actual daily sales for ``horizon_days`` days starting at the cutoff.

    The forecast is the product of the store's exponentially smoothed level, the chain-wide weekday factor and
    the probability that the store is still open, given its days without sales and its usual trading rate.
    """
    end_date = cutoff + timedelta(horizon_days - 1)
    daily_sales = materialize(
        filter_not_null(sales, "store_id")
        .filter(col("transaction_date") <= end_date)
        .groupBy("store_id", col("transaction_date").alias("date"))
        .agg(money_sum_or_zero(line_gross()).alias("sales"))
    )
    history = daily_sales.filter(col("date") < cutoff)

    decay = 0.5 ** (1 / half_life_days)
    age_days = datediff(lit(cutoff), "date") - 1
    total_weight = (1 - F.pow(decay, F.max(age_days) + 1)) / (1 - decay)
    level = greatest(
        F.sum(col("sales") * F.pow(decay, age_days)) / total_weight, lit(0.0)
    )
    trading_rate = count("*") / (F.max(age_days) - F.min(age_days) + 2)
    p_gap_if_open = F.pow(1 - trading_rate, F.min(age_days))
    p_open = p_gap_if_open / (p_gap_if_open + _CLOSURE_PRIOR_ODDS)

    date_spine = (
        history.groupBy("store_id")
        .agg((level * p_open).alias("level"))
        .withColumn("date", explode(sequence(lit(cutoff), lit(end_date))))
    )
    weekday_factor = get(lit(_compute_weekday_factors(history)), F.weekday("date"))
    return date_spine.join(
        daily_sales.filter(col("date") >= cutoff), ["store_id", "date"], "left"
    ).select(
        "store_id",
        "date",
        zeroifnull("sales").cast(TOTAL_MONEY).alias("actual_sales"),
        F.round(col("level") * weekday_factor, 2).alias("forecast_sales"),
    )


def store_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = STORE_CUTOFF
) -> DataFrame:
    """Forecast each store's daily sales for the four weeks starting at the cutoff.

    Returns 28 rows per store with a sales line before the cutoff. Later sales are reported as ``actual_sales``
    but are never used for training.
    """
    return forecast_stores(read_sales(spark, data_dir), cutoff)
