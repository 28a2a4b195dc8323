"""Tests for the query plan properties that determine performance on large tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.support import get_executed_plan, get_sample_dir
from tillhouse.models.analytics import customer_totals, store_ranking
from tillhouse.models.jobs import daily_sales_kpi
from tillhouse.models.registry import read_star, evaluate_star_view
from tillhouse.models.star import CUSTOMER, PRODUCT, STORE
from tillhouse.operators.joins import fits_broadcast, lookup, with_known_size
from tillhouse.reports.customers import sales_by_customer_group
from tillhouse.reports.periods import compute_monthly_kpis
from tillhouse.reports.products import find_best_sellers
from tillhouse.reports.stores import sales_by_place
from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale down the AQE partition-splitting thresholds so that the sample behaves like a large table.
SCALED_DOWN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def star(spark):
    return read_star(spark, get_sample_dir("sf0.01"))


@pytest.fixture
def hot_star(star):
    """Skew the sample so that one customer, one product and one store each account for a third of the sales lines."""
    skewed_keys = {
        key: when(pmod(F.hash(lit(key), *star.sales.columns), 3) == 0, "hot").otherwise(
            col(key)
        )
        for key in (CUSTOMER, PRODUCT, STORE)
    }
    return replace(
        star, sales=materialize(star.sales.withColumns(skewed_keys).repartition(8))
    )


def get_skew_join_keys(df):
    """Return the ID join keys of the joins in which Spark split a skewed partition."""
    return set(
        re.findall(r"Join\(skew=true\) \[\w*?([a-z]+_id)#", get_executed_plan(df))
    )


def get_file_scans(spark, df):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return [
            line for line in get_executed_plan(df).splitlines() if "FileScan" in line
        ]


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, hot_star):
    with overridden(spark, SCALED_DOWN_CONF):
        joined = lookup(hot_star.sales, hot_star.listings(CUSTOMER), CUSTOMER, "left")
        assert get_skew_join_keys(
            joined.groupBy(CUSTOMER).agg(F.sum("listed"), F.max("transaction_id"))
        ) == {CUSTOMER}


@pytest.mark.parametrize(
    "model, keys",
    [
        pytest.param(
            lambda star: evaluate_star_view("fact_sales", star),
            {CUSTOMER, PRODUCT, STORE},
            id="fact",
        ),
        pytest.param(
            lambda star: evaluate_star_view("daily_sales_kpi", star),
            {PRODUCT, STORE},
            id="kpis",
        ),
        (store_ranking, {CUSTOMER, PRODUCT}),
        (customer_totals, {PRODUCT, STORE}),
        (sales_by_place, {CUSTOMER, PRODUCT, STORE}),
        (sales_by_customer_group, {CUSTOMER, PRODUCT, STORE}),
    ],
)
def test_models_use_skew_joins_when_broadcast_is_disabled(spark, hot_star, model, keys):
    with overridden(
        spark,
        SCALED_DOWN_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"},
    ):
        assert get_skew_join_keys(model(hot_star)) >= keys


def test_duplicate_keys_of_large_dimension_fit_broadcast_once_size_is_known(
    spark, star
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        duplicate_keys_df = star.listings(CUSTOMER).filter(col("listed") > 1)
        assert not fits_broadcast(duplicate_keys_df) and fits_broadcast(
            with_known_size(duplicate_keys_df)
        )
        assert not fits_broadcast(with_known_size(star.customers))


@pytest.mark.parametrize(
    "model", [lambda star: evaluate_star_view("daily_sales_kpi", star), store_ranking]
)
def test_daily_models_push_down_date_filter_and_prune_name_columns(spark, star, model):
    scans = get_file_scans(spark, model(star).filter("date = DATE '2025-03-03'"))
    sales_scans = [scan for scan in scans if "sales_transaction_raw" in scan]
    assert sales_scans and all(
        "EqualTo(transaction_date,2025-03-03)" in scan for scan in sales_scans
    )
    assert not any("customer_name" in scan or "product_name" in scan for scan in scans)


def test_kpis_use_broadcast_joins_with_large_dimension(spark, star):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert not fits_broadcast(star.listings(PRODUCT))
        for kpis in (
            daily_sales_kpi(spark, get_sample_dir("sf0.01")),
            compute_monthly_kpis(star),
        ):
            joins = re.findall(
                r"(\w+Join)\S* \[(?:product|store)_id#", get_executed_plan(kpis)
            )
            assert joins == ["BroadcastHashJoin"] * 2


def test_best_sellers_apply_window_group_limit_before_shuffle(star):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(find_best_sellers(star.sales))
    )
