"""Tests for the models' business rules, using small inputs with hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tests.support import assert_same_rows, make_df, make_sale
from tillhouse.models import analytics, jobs
from tillhouse.models.registry import evaluate_view, build_star, evaluate_star_view
from tillhouse.schemas import CUSTOMERS, PRODUCTS, SALES, STORES

DAY, AS_OF = date(2025, 1, 10), date(2025, 2, 1)
CUSTOMER_ANA = ("C1", "Ana", "f", "Bandung", date(2025, 1, 1))


def make_star_schema(spark, sales, customers=(), products=(), stores=()):
    tables = {SALES: sales, CUSTOMERS: customers, PRODUCTS: products, STORES: stores}
    return build_star(
        {name: make_df(spark, rows, name) for name, rows in tables.items()}
    )


def test_staging_trims_spaces_only(spark):
    raw_rows = [
        (" 007", " Ana ", " féminin ", " Bandung\t ", None),
        ("8", None, "  ", "\u00a0X", None),
    ]
    expected = [
        (" 007", " Ana ", "FÉMININ", "Bandung\t", None),
        ("8", None, "", "\u00a0X", None),
    ]
    assert_same_rows(
        evaluate_view("dim_customer", {CUSTOMERS: make_df(spark, raw_rows, CUSTOMERS)}),
        expected,
    )


@pytest.mark.parametrize(
    "quantity, total, unit_price, gross",
    [
        (3, "100", 100 / 3, Decimal("100.00")),
        (-2, "-20", 10.0, Decimal("-20.00")),
        (1, "-0.005", -0.01, Decimal("-0.01")),
        (0, "10", None, None),
        (None, "10", None, None),
        (2, None, None, None),
    ],
)
def test_unit_price_and_gross_sales(spark, quantity, total, unit_price, gross):
    fact_df = evaluate_star_view(
        "fact_sales",
        make_star_schema(spark, [make_sale(quantity=quantity, total=total)]),
    )
    assert_same_rows(fact_df.select("unit_price", "gross_sales"), [(unit_price, gross)])


def test_total_exceeding_decimal_precision_raises(spark):
    with pytest.raises(ArithmeticException):
        evaluate_star_view(
            "fact_sales",
            make_star_schema(spark, [make_sale(total="9999999999999999.995")]),
        ).collect()


def test_duplicate_join_keys_fan_out_fact_rows_and_null_keys_do_not_match(spark):
    products = [("P1", name, None, None, None) for name in "xyz"]
    sales = [make_sale(), make_sale("T2", customer=None, product="p1")]
    fact_df = evaluate_star_view(
        "fact_sales",
        make_star_schema(
            spark,
            sales,
            [CUSTOMER_ANA, CUSTOMER_ANA, (None, "Nobody", None, None, None)],
            products,
        ),
    )
    expected = [("T1", "Ana", name) for name in "xyz"] * 2 + [("T2", None, None)]
    assert_same_rows(
        fact_df.select("transaction_id", "customer_name", "product_name"), expected
    )


def test_duplicate_customer_doubles_spend_but_not_frequency(spark):
    sales = [
        make_sale(),
        make_sale(),
        make_sale("T2", day=None),
        make_sale("T3", customer="unknown"),
    ]
    features_df = analytics.customer_feature_table(
        make_star_schema(
            spark, sales, [CUSTOMER_ANA, CUSTOMER_ANA, ("C2", "Bo", None, None, None)]
        ),
        AS_OF,
    )
    ana_features = ("C1", "Ana", date(2025, 1, 1), 31, 2, 60, DAY, 22, 30.0)
    assert_same_rows(
        features_df, [ana_features, ana_features, ("C2", "Bo", *[None] * 7)]
    )


def test_features_as_of_date_defaults_to_today(spark):
    start_date = datetime.now(UTC).date()
    row = analytics.customer_feature_table(
        make_star_schema(spark, [make_sale()], [CUSTOMER_ANA])
    ).first()
    assert (
        (start_date - DAY).days
        <= row.recency_days
        <= (datetime.now(UTC).date() - DAY).days
    )


def test_kpis_are_sorted_by_date_and_ratios_are_null_for_invalid_denominators(spark):
    sales = [
        make_sale(None, None, None),
        make_sale(quantity=-2, total="-8"),
        make_sale(),
        make_sale("T1", "2025-01-09", quantity=0),
    ]
    assert [
        tuple(row)
        for row in evaluate_star_view(
            "daily_sales_kpi", make_star_schema(spark, sales)
        ).collect()
    ] == [
        (date(2025, 1, 9), None, 0, 1, None, None),
        (DAY, 2, -1, 1, None, 2.0),
        (None, 10, 1, 0, 10.0, None),
    ]


def test_null_totals_rank_first_and_ties_leave_a_gap(spark):
    sales = [
        make_sale(store="void", quantity=0),
        make_sale(store="a"),
        make_sale(store="b"),
        make_sale(store="low", total="1"),
    ]
    ranks_df = analytics.store_ranking(make_star_schema(spark, sales)).select(
        "store_id", "sales_rank_in_day"
    )
    assert dict(ranks_df.collect()) == {"void": 1, "a": 2, "b": 2, "low": 4}


def test_published_reports_are_sorted_with_null_dates_last(spark, awkward_dir):
    dates = [
        row.date or date.max
        for row in jobs.daily_sales_kpi(spark, awkward_dir).collect()
    ]
    ranks = [
        (row.date or date.max, row[-1])
        for row in jobs.daily_store_sales(spark, awkward_dir).collect()
    ]
    assert dates == sorted(dates) and ranks == sorted(ranks)
    assert dates[-1] == ranks[-1][0] == date.max
