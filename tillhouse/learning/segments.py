"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.learning.clusters import FIT_TASKS, fit_clusters
from tillhouse.models.registry import read_star
from tillhouse.reports.customers import RFM_COLUMNS, compute_rfm_values


def segment_customers(
    customers: DataFrame, num_segments: int = 5, tasks: int = FIT_TASKS
) -> DataFrame:
    """Add a ``segment`` column to the RFM values. Segment 0 is the best: recent, frequent and high-spending.

    The values are heavy-tailed and in different units, so they are log-transformed and standardised for k-means.
    """
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    moments = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if moments[0][0] is None:
        return customers.withColumn("segment", lit(0))

    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    points = customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = fit_clusters(points, "customer_id", num_segments, max_steps=40, tasks=tasks)

    sort_keys = [
        recency - frequency - spend
        for recency, frequency, spend in model.clusterCenters()
    ]
    ranked_clusters = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
    segment = array_position(lit(ranked_clusters), F.col("cluster")) - 1
    return model.transform(points).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    tasks: int = FIT_TASKS,
) -> DataFrame:
    """Assign each purchasing customer to one of five k-means segments.

    Returns one row per known customer with RFM values, excluding the walk-in customer. Segments are numbered from
    0 (best) to 4 (worst). ``tasks`` sets the training parallelism; allow one task per few million customers.
    """
    return segment_customers(
        compute_rfm_values(read_star(spark, data_dir), as_of), tasks=tasks
    )
