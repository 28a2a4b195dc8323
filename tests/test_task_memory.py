"""Tests that per-task memory stays bounded as sales volume grows."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    append_part_file,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_sale,
    write_tables,
)
from tillhouse.jobs import CLOSING_JOBS
from tillhouse.models.registry import read_star
from tillhouse.operators import groups, joins
from tillhouse.plain_sql import plain_sql
from tillhouse.plans.monthly_fact import write_monthly_fact
from tillhouse.schemas import CUSTOMERS, PRODUCT_SNAPSHOTS, PRODUCTS, SALES, STORES
from tillhouse.session import overridden
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runner
from tillhouse.streaming.sales import stream_fact_sales

LINES, IDS, ROWS_PER_TASK = 2000, 20, 20
BYTES_PER_ROW = 64
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    days = [
        f"2025-{month:02d}-{day:02d}" for month in (5, 6) for day in (2, 11, 20)
    ] + [None]
    ids = [n % (IDS - 1) for n in range(IDS)]
    products = [
        (f"P{n}", f"Tea {i}", "Drinks", "Hot", Decimal(10)) for i, n in enumerate(ids)
    ]
    tables = {
        SALES: [
            make_sale(
                f"T{n // 3}",
                days[n % 7],
                f"C{n % 23}",
                f"P{n % 22}",
                f"S{n % 3}",
                total=str(7 + n % 5),
            )
            for n in range(LINES)
        ],
        CUSTOMERS: [
            (f"C{n}", f"Buyer {i}", "fm"[n % 2], f"City {i % 3}", None)
            for i, n in enumerate(ids)
        ],
        PRODUCTS: products,
        PRODUCT_SNAPSHOTS: [(date(2025, 5, 1), *product) for product in products],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def checked_plan(spark, shop_dir, monkeypatch):
    """Provide a function that runs a job with tiny tasks, checks it against its reference SQL and returns its plan."""
    monkeypatch.setattr(groups, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run_and_get_plan(name):
        result = CLOSING_JOBS[name](spark, shop_dir)
        assert_matches_sql(result, shop_dir, plain_sql(name))
        return get_executed_plan(result)

    return run_and_get_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_id_join_strategies(*plans):
    """Return the strategies used for joins on a customer, product, store or transaction ID."""
    return set(
        re.findall(
            r"(\w+Join)\S* \[\w*(?:customer|product|store|transaction)_id#",
            "".join(plans),
        )
    )


def min_shuffle_partitions(plan, *keys):
    """Return the minimum guaranteed partition count of the shuffles on ``keys``, or 1 if AQE may coalesce them."""
    keys_pattern = "".join(rf"{key}#\d+, " for key in keys)
    shuffles = re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\), (\w+)", plan)
    return min(
        (
            int(count) if origin == "REPARTITION_BY_NUM" else 1
            for count, origin in shuffles
        ),
        default=1,
    )


@pytest.mark.parametrize(
    "name", ["promotion_uplift", "list_price_discounts", "category_sales_as_sold"]
)
def test_product_day_shuffle_partitions_scale_with_sales(checked_plan, name):
    plan = checked_plan(name)
    assert (
        min(
            min_shuffle_partitions(plan, "product_id", "day"),
            min_shuffle_partitions(plan, "product_id"),
        )
        >= (LINES + IDS) / ROWS_PER_TASK
    )


def test_surrogate_key_lookup_uses_shuffled_hash_joins(
    spark, checked_plan, written_plans
):
    with overridden(spark, NO_BROADCAST_CONF):
        checked_plan("surrogate_key_star")
    fact_plans = [plan for plan in written_plans if "customer_key" in plan]
    resent_receipt_plans = [plan for plan in written_plans if "LeftSemi" in plan]
    assert (
        get_id_join_strategies(*fact_plans)
        == get_id_join_strategies(*resent_receipt_plans)
        == {"ShuffledHashJoin"}
    )


def test_hash_join_requires_table_above_broadcast_threshold_that_fits_in_memory(spark):
    assert [
        joins.suits_hash_join(spark.range(row_count))
        for row_count in (10, 10**7, 10**10)
    ] == [False, True, False]


def test_customer_group_distinct_counts_use_bounded_partitions(checked_plan):
    plan = checked_plan("customer_group_sales")
    assert min_shuffle_partitions(plan, "transaction_id") >= LINES / ROWS_PER_TASK
    assert not re.search(r"hashpartitioning\(level#[^)]*_id#", plan)


def test_customer_group_keeps_sales_with_null_transaction_id(run):
    rows = run("customer_group_sales", [make_sale(receipt=None)]).collect()
    assert [
        (row.total_sales, row.transactions, row.avg_order_value) for row in rows
    ] == [(10, 0, None)] * 4


def test_best_seller_shuffle_partitions_scale_with_sales(checked_plan):
    assert (
        min_shuffle_partitions(
            checked_plan("top_products_per_store"), "store_id", "month", "product_id"
        )
        >= LINES / ROWS_PER_TASK
    )


def test_fact_joins_large_dimensions_without_sorting(spark, checked_plan):
    assert get_id_join_strategies(checked_plan("fact_sales")) == {"BroadcastHashJoin"}
    with overridden(spark, NO_BROADCAST_CONF):
        plan = checked_plan("fact_sales")
    assert get_id_join_strategies(plan) == {"ShuffledHashJoin"} and "Sort" not in plan


def test_monthly_fact_joins_large_dimensions_without_sorting(
    spark, checked_plan, written_plans
):
    with overridden(spark, NO_BROADCAST_CONF):
        checked_plan("fact_sales_by_month")
    assert get_id_join_strategies(*written_plans) == {"ShuffledHashJoin"}


def test_monthly_fact_writes_partitions_without_sorting(
    spark, checked_plan, monkeypatch
):
    spark.sql("CREATE DATABASE probe")
    spark.sql(
        "CREATE TABLE probe.lines (quantity int, month string) USING parquet PARTITIONED BY (month)"
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if "quantity" in writer._df.columns:
            explain_sql = (
                "EXPLAIN INSERT INTO probe.lines SELECT quantity, month FROM {rows}"
            )
            plans.append(spark.sql(explain_sql, rows=writer._df).first().plan)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    checked_plan("fact_sales_by_month")
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in plans] == [
        (True, False)
    ] * 2


def test_monthly_fact_transaction_shuffle_partitions_scale_with_sales(
    spark, checked_plan, written_plans
):
    original_conf = spark.conf.getAll
    plans = checked_plan("fact_sales_by_month") + "".join(written_plans)
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*transaction_id#\d+, (\d+)\)", plans
    )
    assert min(map(int, partition_counts)) >= LINES / ROWS_PER_TASK
    assert spark.conf.getAll == original_conf


def test_monthly_fact_hash_joins_dimensions_too_large_for_default_partitions(
    spark, shop_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", BYTES_PER_ROW)
    with overridden(spark, NO_BROADCAST_CONF):
        fact = write_monthly_fact(Warehouse(spark), read_star(spark, shop_dir))
    assert_matches_sql(fact.drop("month"), shop_dir, plain_sql("fact_sales"))
    assert get_id_join_strategies(*written_plans) == {"ShuffledHashJoin"}


def test_streaming_fact_joins_large_dimensions_without_sorting(
    spark, checked_plan, monkeypatch, capsys
):
    queries, original_start = [], runner.start

    def start_and_capture_query(spark, writer):
        queries.append(original_start(spark, writer))
        return queries[-1]

    monkeypatch.setattr(runner, "start", start_and_capture_query)
    with overridden(spark, NO_BROADCAST_CONF):
        checked_plan("stream_fact_sales")
    queries[0].explain()
    assert get_id_join_strategies(capsys.readouterr().out) == {"ShuffledHashJoin"}


def test_streaming_fact_restarts_with_more_partitions_after_dimension_grows(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", BYTES_PER_ROW)
    landing = str(tmp_path / "landing")
    location = str(tmp_path / "tables")
    queries = []
    original_start = runner.start

    def start_and_capture_query(spark, writer):
        queries.append(original_start(spark, writer))
        return queries[-1]

    monkeypatch.setattr(runner, "start", start_and_capture_query)
    append_part_file(landing, PRODUCTS, [])
    append_part_file(landing, STORES, [])
    for customer_ids in (range(2), range(2, 60)):
        append_part_file(
            landing,
            CUSTOMERS,
            [(f"C{n}", f"Buyer {n}", "f", "City", None) for n in customer_ids],
        )
        append_part_file(
            landing, SALES, [make_sale(f"T{n}", customer=f"C{n}") for n in customer_ids]
        )
        with overridden(spark, NO_BROADCAST_CONF):
            fact = stream_fact_sales(spark, landing, location)
    assert_same_rows(
        fact.select("transaction_id", "customer_name"),
        [(f"T{n}", f"Buyer {n}") for n in range(60)],
    )
    queries[-1].explain()
    plan = capsys.readouterr().out
    assert get_id_join_strategies(plan) == {"ShuffledHashJoin"}
    assert (
        min(map(int, re.findall(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)))
        >= 60
    )
