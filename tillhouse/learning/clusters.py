"""Deterministic k-means whose result does not depend on the input file layout or the session configuration."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

SEED = 17
# Seeded algorithms sample per partition, so the partition count affects the model just as the seed does.
FIT_TASKS = 8


def repartition_deterministically(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition and sort by the unique ``keys``, because seeded algorithms are sensitive to row order."""
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys)


def fit_clusters(
    points: DataFrame, key: str, max_clusters: int, max_steps: int, tasks: int
) -> KMeansModel:
    """Fit up to ``max_clusters`` clusters on ``features``. Requires at least one row. The model adds ``cluster``."""
    # The block solver (the default for dense vectors) fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=max_clusters,
        maxIter=max_steps,
        tol=0.01,
        seed=SEED,
        solver="row",
        predictionCol="cluster",
    )
    return kmeans.fit(repartition_deterministically(points, tasks, key))
