"""Final step of the nightly run: test the newly published models and log the results by date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, zeroifnull

from tillhouse.models.registry import read_published_star
from tillhouse.plans.steps import Outcome, Status, attempt
from tillhouse.quality.data_tests import format_failed_tests, run_data_tests
from tillhouse.session import get_session_date
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import Warehouse

DATA_TESTS = "data_tests"
LOG_TABLE = "audit.data_tests"

_TEST_KEY_COLUMNS = ["model", "column_name", "test"]
_LOG_SCHEMA = "model string, column_name string, test string, failures bigint, passed boolean, as_of date"


def _read_log(warehouse: Warehouse) -> DataFrame:
    return StoredTable(
        warehouse.spark, warehouse.storage(LOG_TABLE).path, schema=_LOG_SCHEMA
    ).read()


def verify_build(
    warehouse: Warehouse,
    build_outcomes: Sequence[Outcome],
    as_of: date | None = None,
    retries: int = 0,
) -> Outcome:
    """Run all data tests if every build step succeeded, overwriting any logged results for the same date.

    A failing test fails this step, but the models remain published.
    """
    if any(outcome.status != Status.DONE for outcome in build_outcomes):
        return Outcome(DATA_TESTS, Status.SKIPPED, detail="needs all models")
    run_date = lit(as_of or get_session_date(warehouse.spark))

    def run_and_log() -> str:
        results = run_data_tests(read_published_star(warehouse)).withColumn(
            "as_of", run_date
        )
        log_df = warehouse.replace_table(
            LOG_TABLE,
            _read_log(warehouse).filter(col("as_of") != run_date).union(results),
        )
        return "; ".join(format_failed_tests(log_df.filter(col("as_of") == run_date)))

    outcome = attempt(DATA_TESTS, run_and_log, retries)
    return replace(outcome, status=Status.FAILED) if outcome.detail else outcome


def compare_with_previous(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compare the test results for ``as_of`` with the previous logged date, flagging regressions as ``worsened``."""
    log_df = _read_log(warehouse)
    run_date = col("as_of")
    current = log_df.filter(run_date == as_of).drop("as_of")
    previous = log_df.filter(
        run_date == log_df.filter(run_date < as_of).agg(F.max(run_date)).scalar()
    )
    joined = current.join(
        previous.select(*_TEST_KEY_COLUMNS, col("failures").alias("previous_failures")),
        _TEST_KEY_COLUMNS,
        "left",
    )
    return joined.withColumns(
        {
            "worsened": col("failures") > zeroifnull("previous_failures"),
            "run_passed": current.agg(bool_and("passed")).scalar(),
        }
    )
