"""Month-end close: jobs that default to today's date, pinned to the end of the last closed month.

The results do not depend on the run date, so they can be archived and compared.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import REPORT_DATE
from tillhouse.learning import segments
from tillhouse.models import jobs as models
from tillhouse.plans import build, history
from tillhouse.quality import duplicates
from tillhouse.reports import customers
from tillhouse.streaming import sales as sales_streams


def warehouse_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build all models as of the month-end close and return their control totals."""
    return build.warehouse_build(spark, data_dir, REPORT_DATE, location)


def customer_features(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute each customer's tenure, recency, frequency and spend as of the month-end close."""
    return models.customer_features(spark, data_dir, REPORT_DATE, location)


def stream_customer_features(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute the streaming customer features, with recency measured as of the month-end close."""
    return sales_streams.stream_customer_features(
        spark, data_dir, REPORT_DATE, location
    )


def customer_features_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill customer features for the first day of each month up to the month-end close."""
    return history.customer_features_backfill(
        spark, data_dir, last=REPORT_DATE, location=location
    )


def person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's recency, frequency and spend across all their customer IDs as of the month-end close."""
    return duplicates.person_features(spark, data_dir, REPORT_DATE)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores as of the month-end close."""
    return customers.rfm_scores(spark, data_dir, REPORT_DATE)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's typical purchase interval and whether they were overdue at the month-end close."""
    return customers.purchase_intervals(spark, data_dir, REPORT_DATE)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's model-assigned segment as of the month-end close."""
    return segments.customer_segments(spark, data_dir, REPORT_DATE)
