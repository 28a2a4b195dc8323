"""Test what jobs read and shuffle, and that results do not depend on the physical plan. All data is synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    make_sale,
    write_tables,
)
from tillhouse.models.registry import read_star, evaluate_star_view
from tillhouse.operators import groups
from tillhouse.plain_sql import plain_sql
from tillhouse.plans import erasure
from tillhouse.plans.monthly_fact import (
    MONTHLY_FACT_TABLE,
    fact_sales_by_month,
    summarize_months,
    write_monthly_fact,
)
from tillhouse.quality.audits import find_conflicts, transaction_conflicts
from tillhouse.schemas import CUSTOMERS, PRODUCTS, SALES, STORES
from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}
NAMES = {"customer_name", "product_name"}
STORE_ATTRIBUTES = {"store_name", "store_city", "store_region"}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write many customers and products but few stores, with null, unmatched and duplicate keys and edge-case amounts."""
    ids = [*range(3000), 1]
    sales = [
        make_sale(),
        make_sale(),
        make_sale("T2", "2025-06-30", "C2", "P2", "S2", 3, "10.005"),
        make_sale(*[None] * 5),
    ]
    sales += [
        make_sale("T3", customer="c1", product="p1", store="s1", quantity=quantity)
        for quantity in (0, None, -7)
    ]
    tables = {
        SALES: [*sales, make_sale("T4", customer="C4", total=None)],
        CUSTOMERS: [
            (f"C{n}", f"Buyer {i}", None, None, None) for i, n in enumerate(ids)
        ]
        + [(None,) * 5],
        PRODUCTS: [(f"P{n}", f"Tea {i}", None, None, None) for i, n in enumerate(ids)]
        + [(None,) * 5],
        STORES: [
            (store, f"Shop {i}", "Town", None)
            for i, store in enumerate(["S1", "S1", "S1", "S2", None])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def materialize_sales(spark, rows):
    return materialize(make_df(spark, rows, SALES))


def erase_customer_ids(warehouse, *ids):
    return erasure.erase_customers(
        warehouse, make_df(warehouse.spark, zip(ids), "customer_id string")
    )


def find_shuffles(plan):
    """Return the shuffle Exchange nodes of a plan that AQE has not yet re-optimized."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return find_shuffles(plan.executedPlan())
    children = plan.children()
    child_shuffles = [
        node
        for i in range(children.size())
        for node in find_shuffles(children.apply(i))
    ]
    return [plan, *child_shuffles] if plan.nodeName() == "Exchange" else child_shuffles


def sum_shuffle_metric(df, metric):
    """Run the query and sum ``metric`` across its shuffles."""
    df.collect()
    return sum(
        node.metrics().apply(metric).value()
        for node in find_shuffles(df._jdf.queryExecution().executedPlan())
    )


@pytest.mark.parametrize(
    "limit, carried", [("10m", set()), ("4k", NAMES), ("-1", NAMES | STORE_ATTRIBUTES)]
)
def test_monthly_fact_does_not_shuffle_unit_price_or_broadcast_dimensions(
    spark, shop_dir, written, limit, carried
):
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        write_monthly_fact(Warehouse(spark), read_star(spark, shop_dir))
    (plan,) = written
    shuffled_columns = {
        name for node in find_shuffles(plan) for name in node.schema().fieldNames()
    }
    assert plan.toString().count("REBALANCE_PARTITIONS_BY_COL") == 1
    assert shuffled_columns & {"unit_price", *NAMES, *STORE_ATTRIBUTES} == carried


@pytest.mark.parametrize("limit", ["10m", "4k", "-1"])
def test_monthly_fact_matches_view_at_any_broadcast_threshold(spark, shop_dir, limit):
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_matches_sql(
            fact_sales_by_month(spark, shop_dir),
            shop_dir,
            plain_sql("fact_sales_by_month"),
        )
    table_df = spark.table(MONTHLY_FACT_TABLE).drop("month")
    view_df = evaluate_star_view("fact_sales", read_star(spark, shop_dir))
    assert table_df.dtypes == view_df.dtypes and collect_sorted_rows(
        table_df
    ) == collect_sorted_rows(view_df)


@pytest.mark.parametrize("limit", ["10m", "4k"])
@pytest.mark.parametrize("quantity", [1, 0, None])
def test_monthly_fact_raises_on_total_overflow(spark, shop_dir, limit, quantity):
    star = replace(
        read_star(spark, shop_dir),
        sales=materialize_sales(spark, [make_sale(quantity=quantity, total="1e20")]),
    )
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: limit}), pytest.raises(
        ArithmeticException
    ):
        write_monthly_fact(Warehouse(spark), star)


def test_monthly_measures_are_not_shuffled_per_transaction(spark):
    def build_summary(amount_expr):
        measure_exprs = [
            f"int({amount_expr}) AS quantity",
            f"CAST({amount_expr} AS DECIMAL(18, 2)) AS gross_sales",
        ]
        key_exprs = ["id AS transaction_id", "DATE '2025-06-01' AS transaction_date"]
        return summarize_months(
            spark.range(20_000).selectExpr(*key_exprs, *measure_exprs)
        )

    with overridden(spark, AQE_DISABLED_CONF):
        varied_bytes, null_bytes = (
            sum_shuffle_metric(build_summary(amount_expr), "shuffleBytesWritten")
            for amount_expr in ("hash(id)", "NULL")
        )
    assert varied_bytes < 1.1 * null_bytes


def test_monthly_summary_counts_rows_with_null_transaction_ids_or_measures(run):
    sales = [make_sale(None, None, quantity=None, total=None)] * 2 + [
        make_sale(None),
        make_sale(quantity=0),
    ]
    sale_date = date(2025, 1, 10)
    expected = [
        (None, 2, 0, None, None, None, None),
        (date(2025, 1, 1), 2, 1, sale_date, sale_date, Decimal(10), 1),
    ]
    assert_same_rows(run("fact_sales_by_month", sales), expected)


def test_non_conflicting_transactions_are_shuffled_only_once(spark):
    sales = [make_sale(f"T{n // 3}", product=f"P{n}") for n in range(900)] + [
        make_sale("twice")
    ] * 2
    with overridden(spark, AQE_DISABLED_CONF | {BROADCAST_THRESHOLD_KEY: "-1"}):
        conflicts_df = find_conflicts(materialize_sales(spark, sales))
        assert sum_shuffle_metric(conflicts_df, "shuffleRecordsWritten") < 1.05 * len(
            sales
        )
    assert_same_rows(conflicts_df, [("twice", 2, 1, 1, 1, 1)])


@pytest.mark.parametrize(
    "rows_per_task",
    [5, 25, groups.ROWS_PER_TASK],
    ids=["all hot", "some hot", "none hot"],
)
def test_edge_case_conflicts_match_sql_with_and_without_hot_keys(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", rows_per_task)
    sales = (
        [make_sale("blank", *[None] * 6)] * 3
        + [make_sale(None)] * 4
        + [make_sale("")] * 2
        + [make_sale("alone"), make_sale("Alone")]
    )
    sales += [
        make_sale("unrounded", total="1"),
        make_sale("unrounded", total="1.0000000001"),
    ]
    sales += [
        make_sale("null", None),
        make_sale("null", customer=None),
        make_sale("null", store=None),
        make_sale("null"),
    ]
    sales += [make_sale("null twice", None, None)] * 2 + [
        make_sale("null twice", product="P2")
    ]
    sales += [
        make_sale("case"),
        make_sale("case", customer="c1"),
        make_sale("empty", store=""),
        make_sale("empty", store=" "),
    ]
    sales += [
        make_sale("mixed", f"2025-01-0{1 + n % 2}", f"C{n % 3}", store=f"S{n % 4}")
        for n in range(30)
    ]
    data_dir = write_tables(tmp_path, {SALES: sales})
    assert_matches_sql(
        transaction_conflicts(spark, data_dir),
        data_dir,
        plain_sql("transaction_conflicts"),
    )


def test_split_hot_keys_isolates_skew_and_scales_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 200)
    df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id DIV 3) AS receipt")
    regular_df, hot_df = groups.split_hot_keys(df, "receipt")
    assert_same_rows(regular_df.union(hot_df), df)
    assert (
        hot_df.filter("receipt = -1").count() == 2000
        and hot_df.count() < 2020
        and regular_df.intersect(hot_df).isEmpty()
    )
    assert regular_df.selectExpr("spark_partition_id()").distinct().count() == 30
