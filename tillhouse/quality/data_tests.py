"""Post-build data tests for null keys, uniqueness and referential integrity."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillhouse.models.registry import DIMENSIONS, read_star
from tillhouse.models.star import DIMENSION_KEYS, StarSchema
from tillhouse.quality.audits import union_dimension_keys
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

FACT = "fact_sales"
_EXTRA_FACT_COLUMNS = ("transaction_id", "transaction_date")

TESTS = (
    *(
        (model, key, test)
        for model, key in zip(DIMENSIONS, DIMENSION_KEYS)
        for test in ("not_null", "unique")
    ),
    *((FACT, column, "not_null") for column in (*_EXTRA_FACT_COLUMNS, *DIMENSION_KEYS)),
    *((FACT, key, "relationships") for key in DIMENSION_KEYS),
)


def _count_failures(model: str, column: str, test: str) -> Column:
    is_null_id = col("id").isNull()
    dimension_rows = col("listed")
    fact_rows = col("fact_rows")
    if test == "not_null":
        failures = when(is_null_id, fact_rows if model == FACT else dimension_rows)
    elif test == "unique":
        failures = when(~is_null_id & (dimension_rows > 1), 1)
    else:
        failures = when(~is_null_id & dimension_rows.isNull(), fact_rows)
    return coalesce(F.sum(when(col("key") == column, failures)), lit(0))


def run_data_tests(star: StarSchema) -> DataFrame:
    """Return one row per test in :data:`TESTS` with its failure count, using a single pass over the sales."""
    # Transaction id and date are only checked for nulls, so collapse their non-null values into one group.
    not_null_markers = {
        name: when(col(name).isNotNull(), "") for name in _EXTRA_FACT_COLUMNS
    }
    fact_keys = (
        star.lines(*DIMENSION_KEYS)
        .withColumns(not_null_markers)
        .unpivot("copies", [*_EXTRA_FACT_COLUMNS, *DIMENSION_KEYS], "key", "id")
    )
    key_counts = (
        fact_keys.unionByName(union_dimension_keys(star), allowMissingColumns=True)
        .groupBy("key", "id")
        .agg(F.sum("copies").alias("fact_rows"), F.sum("listed").alias("listed"))
    )
    results = [
        struct(*map(lit, test), _count_failures(*test).alias("failures"))
        for test in TESTS
    ]
    return (
        key_counts.agg(array(*results).alias("results"))
        .select(inline("results"))
        .toDF("model", "column_name", "test", "failures")
        .withColumn("passed", col("failures") == 0)
    )


def format_failed_tests(results: DataFrame) -> list[str]:
    """Return one message per failed test, or an empty list if all tests passed."""
    failed = results.filter(~col("passed")).collect()
    return [
        f"{row.test} on {row.model}.{row.column_name}: {row.failures}" for row in failed
    ]


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all fourteen tests on the star schema, log whether they passed, and return their results.

    Returns one row per test. ``not_null`` and ``relationships`` count failing rows, while ``unique`` counts
    duplicated ids. A failed test does not fail the job.
    """
    results = materialize(run_data_tests(read_star(spark, data_dir)))
    if failed := format_failed_tests(results):
        log.warning(
            "%d of %d data tests failed: %s", len(failed), len(TESTS), "; ".join(failed)
        )
    else:
        log.info("All %d data tests passed.", len(TESTS))
    return results
