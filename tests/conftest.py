"""Shared fixtures: a single Spark session for the test suite and input data directories for jobs."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    NIGHTLY_FILES,
    reset_catalog,
    get_sample_dir,
    write_tables,
    write_tsv,
)
from tillhouse.ingest.datasets import DATASETS
from tillhouse.jobs import CLOSING_JOBS
from tillhouse.schemas import SALES
from tillhouse.session import build_session


def pytest_collection_modifyitems(items):
    """Run recovery tests last: after losing its only executor, a local session leaks broadcasts and fills its heap."""
    items.sort(key=lambda item: item.path.name == "test_recovery.py")


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    """Yield the shared session and reset its catalog after each test."""
    yield session
    reset_catalog(session)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the realistic sample, edge-case and empty input directories."""
    return (
        get_sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


@pytest.fixture
def landing(tmp_path_factory):
    """Return a function that writes the four nightly files, with per-dataset overrides, and returns their directory."""

    def write_files(**overrides):
        landing_dir = tmp_path_factory.mktemp("landing")
        for dataset in DATASETS:
            write_tsv(
                landing_dir / dataset.file_name,
                dataset.schema.names,
                (NIGHTLY_FILES | overrides)[dataset.name],
            )
        return str(landing_dir)

    return write_files


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job as of the closing date on the given sales rows and other tables."""

    def run_job(name, sales=(), **tables):
        return CLOSING_JOBS[name](
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), {SALES: sales, **tables}),
        )

    return run_job
