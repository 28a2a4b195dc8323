"""Predict each customer's churn probability and spend after a cutoff date.

Both models are trained on a snapshot taken one horizon before the cutoff, so its labels are known by the cutoff.
Sales on or after the cutoff are only returned alongside the predictions, for evaluation.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from tillhouse.defaults import CUSTOMER_CUTOFF
from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.reports.lines import filter_identified_purchases
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales

HORIZON_DAYS = 90

# Smoothing days added to each customer's history, so a first visit yesterday does not imply one visit per day.
_PRIOR_DAYS = 60
# Prior odds that a customer churns after any given visit.
_CHURN_PRIOR_ODDS = 0.1


def build_customer_features(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build per-customer features and labels as of the cutoff and as of the training snapshot (``rehearsal``)."""
    visits = (
        filter_identified_purchases(sales)
        .filter(col("transaction_date") < cutoff + timedelta(horizon))
        .groupBy("customer_id", "transaction_date")
        .agg(money_sum_or_zero("amount").alias("spend"))
        .withColumn("rehearsal", explode(lit([True, False])))
    )
    snapshot_date = when(col("rehearsal"), lit(cutoff - timedelta(horizon))).otherwise(
        lit(cutoff)
    )
    days_ago = datediff(snapshot_date, "transaction_date")
    spend = col("spend")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, horizon)
    in_horizon = days_ago.between(1 - horizon, 0)
    features_df = visits.groupBy("customer_id", "rehearsal").agg(
        F.min(when(is_past, days_ago)).alias("recency_days"),
        F.max(when(is_past, days_ago)).alias("tenure_days"),
        count_if(is_past).alias("visits"),
        count_if(is_recent).alias("recent_visits"),
        money_sum_or_zero(when(is_past, spend)).cast("double").alias("lifetime_spend"),
        money_sum_or_zero(when(is_recent, spend)).alias("previous_spend"),
        money_sum_or_zero(when(in_horizon, spend)).alias("actual_spend"),
        (count_if(in_horizon) == 0).alias("churned"),
    )
    return materialize(features_df.filter(col("visits") > 0))


def _visit_rate() -> Column:
    return col("visits") / (col("tenure_days") - col("recency_days") + _PRIOR_DAYS)


def _missed_visits() -> Column:
    return _visit_rate() * col("recency_days")


def _fit_predict(
    customers: DataFrame,
    features: list[Column],
    label: str,
    family: str,
    weight: Column,
) -> DataFrame:
    """Fit a GLM on the training snapshot and return the cutoff snapshot with a ``prediction`` column."""
    dataset = customers.withColumns(
        {
            "features": array_to_vector(array(*features)),
            "label": col(label).cast("double"),
            "weight": weight,
        }
    )
    train_df = dataset.filter("rehearsal")
    inference_df = dataset.filter(~col("rehearsal"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        default_prediction = 0.5 if family == "binomial" else 0.0
        return inference_df.withColumn(
            "prediction", lit(default_prediction if min_label is None else min_label)
        )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-4, tol=1e-4
    ).fit(train_df)
    return model.transform(inference_df)


def score_churn(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate the probability that each customer makes no purchase within the horizon, using logistic regression."""
    count_cols = [
        col(name) for name in ("recency_days", "tenure_days", "visits", "recent_visits")
    ]
    features = [sqrt("recency_days"), *map(log1p, [*count_cols, _missed_visits()])]
    scored = _fit_predict(
        build_customer_features(sales, cutoff, horizon),
        features,
        "churned",
        "binomial",
        weight=lit(1.0),
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "churned",
        F.round("prediction", 6).alias("churn_probability"),
    )


def forecast_spend(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each customer's spend within the horizon, using linear regression on their visit and spend rates.

    The rates are discounted by the probability that the customer has churned, which increases with missed visits.
    Frequent buyers have higher variance, so they get lower sample weights.
    """
    p_active = 1 / (1 + _CHURN_PRIOR_ODDS * expm1(least(_missed_visits(), lit(30.0))))
    smoothed_tenure = col("tenure_days") + _PRIOR_DAYS
    spend_rate = horizon * col("lifetime_spend") / smoothed_tenure
    features = [
        spend_rate,
        spend_rate * p_active,
        horizon * _visit_rate() * p_active,
        col("recent_visits"),
    ]
    weight = 1 / (2 + horizon * col("visits") / smoothed_tenure)
    scored = _fit_predict(
        build_customer_features(sales, cutoff, horizon),
        features,
        "actual_spend",
        "gaussian",
        weight,
    )
    predicted_spend = F.round(greatest("prediction", lit(0.0)), 2).alias(
        "predicted_spend"
    )
    return scored.select(
        "customer_id", "previous_spend", "actual_spend", predicted_spend
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict the probability that each customer makes no purchase in the 90 days starting at the cutoff.

    Returns one row per identified customer with a purchase before the cutoff. ``churned`` is the actual outcome,
    for model evaluation; it is only valid once the 90 days have elapsed.
    """
    return score_churn(read_sales(spark, data_dir), cutoff)


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict each customer's spend in the 90 days starting at the cutoff.

    Returns one row per identified customer with a purchase before the cutoff. Actual spend in the previous
    90 days and in the forecast period is included for model evaluation.
    """
    return forecast_spend(read_sales(spark, data_dir), cutoff)
