"""Entry point for the nightly pipeline: four file loads, the readiness check, the model build and its data tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.datasets import DATASETS, Dataset
from tillhouse.ingest.load import refresh_raw_table
from tillhouse.plans.build import build_models, control_totals, published_models
from tillhouse.plans.steps import Outcome, attempt
from tillhouse.plans.verification import DATA_TESTS, verify_build
from tillhouse.schemas import RAW_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class NightlyReport:
    """The result of a nightly run: the warehouse and the outcome of each step."""

    warehouse: Warehouse
    outcomes: list[Outcome]

    def control_totals(self) -> DataFrame:
        """Return row counts and sums for the raw tables and the models published by this run."""
        models = published_models(
            outcome for outcome in self.outcomes if outcome.step != DATA_TESTS
        )
        return control_totals(self.warehouse, [*RAW_TABLES, *models])


def load_step(
    warehouse: Warehouse, dataset: Dataset, input_dir: str, retries: int = 1
) -> Outcome:
    """Refresh one raw table from its file in ``input_dir``. If the file is rejected, the existing rows are kept."""

    def load_file() -> str:
        report = refresh_raw_table(
            warehouse, dataset, f"{input_dir}/{dataset.file_name}"
        )
        return f"{report.row_count} rows under the columns {', '.join(report.columns)}"

    return attempt(dataset.table, load_file, retries)


def run_nightly_pipeline(
    spark: SparkSession,
    input_dir: str,
    location: str,
    as_of: date | None = None,
    retries: int = 1,
    datasets: Sequence[Dataset] = DATASETS,
    run_tests: bool = True,
) -> NightlyReport:
    """Load the four files in ``input_dir`` into the warehouse at ``location``, then rebuild and test its models.

    The loads are independent: the models are built on yesterday's rows of a table whose file was
    refused. Each step replaces its table whole, so a night that was stopped can be started again.
    """
    warehouse = Warehouse(spark, location)
    load_outcomes = run_concurrently(
        spark,
        [
            partial(load_step, warehouse, dataset, input_dir, retries)
            for dataset in datasets
        ],
    )
    build_outcomes = build_models(warehouse, as_of, retries)
    test_outcomes = (
        [verify_build(warehouse, build_outcomes, as_of, retries)] if run_tests else []
    )
    return NightlyReport(warehouse, load_outcomes + build_outcomes + test_outcomes)
