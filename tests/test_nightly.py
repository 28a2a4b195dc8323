"""End-to-end tests for the nightly pipeline, covering rejected files, failures, retries and reruns.

All customer records and invalid files here are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_sale, write_tables
from tillhouse.models.jobs import customer_features, daily_sales_kpi
from tillhouse.plans.nightly import run_nightly_pipeline
from tillhouse.plans.verification import compare_with_previous
from tillhouse.session import get_session_date
from tillhouse.sources.warehouse import Warehouse

AS_OF = date(2025, 8, 1)


def get_unsuccessful_steps(report):
    return {
        outcome.step: outcome.status
        for outcome in report.outcomes
        if outcome.status != "done"
    }


def inject_publish_failure(monkeypatch, method_name, target_name, times):
    """Make the warehouse fail so many times to publish one table or view."""
    original_method = getattr(Warehouse, method_name)
    remaining_failures = iter(range(times))

    def flaky_publish(self, name, *args, **kwargs):
        if name == target_name and next(remaining_failures, None) is not None:
            raise OSError("storage is unreachable")
        return original_method(self, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, method_name, flaky_publish)


def test_pipeline_publishes_all_outputs_and_is_idempotent(spark, landing, tmp_path):
    first_report = run_nightly_pipeline(spark, landing(), str(tmp_path), AS_OF)
    totals = first_report.control_totals().collect()
    assert get_unsuccessful_steps(first_report) == {} and len(totals) == 15
    assert {float(row.amount_total) for row in totals if row.amount_total} == {7.5}
    assert spark.table("analytics.customer_features").first().recency_days == 10
    assert_same_rows(
        run_nightly_pipeline(spark, landing(), str(tmp_path), AS_OF).control_totals(),
        totals,
    )


def test_rejected_file_preserves_existing_rows_and_does_not_block_other_steps(
    spark, landing, tmp_path
):
    run_nightly_pipeline(spark, landing(), str(tmp_path), AS_OF)
    spark.sql("DROP TABLE raw.sales_transaction_raw")
    report = run_nightly_pipeline(
        spark,
        landing(sales=[["T9", "someday"]], stores=[["S1", "Renamed"]]),
        str(tmp_path),
        AS_OF,
    )
    assert get_unsuccessful_steps(report) == {"sales_transaction_raw": "refused"}
    fact_df = spark.table("mart.fact_sales").select("transaction_id", "store_name")
    assert_same_rows(fact_df, [("T1", "Renamed"), ("T2", "Renamed")])


def test_failed_step_is_retried_once(spark, landing, tmp_path, monkeypatch):
    inject_publish_failure(monkeypatch, "replace_table", "raw.stores_raw", times=1)
    report = run_nightly_pipeline(spark, landing(), str(tmp_path), AS_OF)
    assert get_unsuccessful_steps(report) == {}
    assert [outcome.step for outcome in report.outcomes if outcome.attempts == 2] == [
        "stores_raw"
    ]


def test_data_test_failure_is_logged_and_fails_run_but_keeps_models(
    spark, landing, tmp_path
):
    first_report = run_nightly_pipeline(
        spark, landing(stores=[["S1"], ["S1"]]), str(tmp_path), AS_OF
    )
    assert (
        get_unsuccessful_steps(first_report) == {"data_tests": "failed"}
        and first_report.control_totals().count() == 15
    )
    next_day = date(2025, 8, 2)
    for customers in ([["C1"]], [["C2"]]):
        report = run_nightly_pipeline(
            spark, landing(customers=customers), str(tmp_path), next_day
        )
    assert report.outcomes[-1].detail == "relationships on fact_sales.customer_id: 2"
    assert spark.table("audit.data_tests").count() == 2 * 14
    changed_df = compare_with_previous(report.warehouse, next_day).filter(
        "failures <> previous_failures"
    )
    expected = [
        ("dim_store", "store_id", "unique", 0, True, 1, False, False),
        ("fact_sales", "customer_id", "relationships", 2, False, 0, True, False),
    ]
    assert_same_rows(changed_df, expected)


def test_features_job_as_of_date_defaults_to_today(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {
            "customers_raw": [("C1", *[None] * 4)],
            "sales_transaction_raw": [make_sale()],
        },
    )
    assert (
        customer_features(spark, input_dir).first().recency_days
        == (get_session_date(spark) - date(2025, 1, 10)).days
    )
