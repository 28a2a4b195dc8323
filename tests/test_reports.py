"""Tests for each report, using small synthetic inputs with hand-computed results and cases on both sides of each threshold."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_sale
from tillhouse.schemas import WALK_IN_CUSTOMER

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def day(offset):
    """Return the date `offset` days after Monday, 6 January 2025."""
    return date(2025, 1, 6) + timedelta(offset)


def make_sale_on_day(offset, **fields):
    return make_sale(day=day(offset).isoformat(), **fields)


def make_list_price(snapshot_date, price):
    return snapshot_date, "P1", None, None, None, price and Decimal(price)


def test_monthly_growth_requires_previous_calendar_month(run):
    sales = [
        make_sale(day="2024-02-05", total="8"),
        make_sale(day="2025-01-31", total="16"),
        make_sale(day=None),
    ]
    sales += [make_sale(day="2025-02-01"), make_sale(day="2025-02-28", quantity=3)]
    sales += [make_sale(day="2025-04-01", quantity=-1, total="-5")]
    expected = [
        (date(2024, 2, 1), 8, 1, 1, 8.0, 8.0, None, None),
        (JANUARY, 16, 1, 1, 16.0, 16.0, None, None),
        (FEBRUARY, 20, 4, 1, 5.0, 20.0, 0.25, 1.5),
        (APRIL, -5, -1, 1, None, -5.0, None, None),
    ]
    assert_same_rows(run("monthly_sales_kpi", sales), expected)


def test_rolling_windows_cover_exactly_7_and_28_days(run):
    sales = [
        make_sale_on_day(offset, customer=f"C{offset}", total=str(2**i))
        for i, offset in enumerate([0, 6, 7, 27, 28])
    ]
    expected = [
        (0, 1, 1, 1, 1),
        (6, 3, 3, 3, 2),
        (7, 6, 7, 7, 3),
        (27, 8, 15, 8, 4),
        (28, 24, 30, 24, 4),
    ]
    assert_same_rows(
        run("rolling_sales_kpi", sales),
        [(day(offset), *row) for offset, *row in expected],
    )


def test_same_store_growth_excludes_openings_and_closures(run):
    sales = [
        make_sale(day="2024-01-31"),
        make_sale(day="2024-01-01", store="closed", total="7"),
        make_sale(day="2024-02-01"),
    ]
    sales += [
        make_sale(total="15"),
        make_sale(store="opened", total="3"),
        make_sale(store="closed", quantity=0),
    ]
    assert_same_rows(run("same_store_growth", sales), [(JANUARY, 1, 15, 10, 0.5, 3, 7)])


def test_top_stores_include_ties_for_third_place(run):
    first_day_totals = zip("ABCDE", ["4", "3", "1", "1", "0.5"])
    second_day_totals = zip("AE", ["1", "3"])
    sales = [
        make_sale_on_day(0, store=store, total=total)
        for store, total in first_day_totals
    ]
    sales += [
        make_sale_on_day(1, store=store, total=total)
        for store, total in second_day_totals
    ] + [make_sale_on_day(3, store="A")]
    top_stores_df = run("top_stores_per_day", sales).select(
        "store_id", "sales_rank_in_day", "share_of_day", "previous_rank"
    )
    expected = [
        ("A", 1, 4 / 9.5, None),
        ("B", 2, 3 / 9.5, None),
        ("C", 3, 1 / 9.5, None),
        ("D", 3, 1 / 9.5, None),
    ]
    assert_same_rows(
        top_stores_df,
        [*expected, ("E", 1, 0.75, 5), ("A", 2, 0.25, 1), ("A", 1, 1.0, None)],
    )


def test_transaction_spanning_two_stores_counts_once_in_city_rollup(run):
    stores = [("S1", None, "Bandung", "West"), ("S2", None, "Bandung", "West")]
    result_df = run(
        "geography_sales_rollup",
        [make_sale(), make_sale(store="S2"), make_sale("T2", store="new")],
        stores_raw=stores,
    )
    expected = [
        *(("store", "West", "Bandung", store, 10, 1, 1, 1) for store in ("S1", "S2")),
        ("store", None, None, "new", 10, 1, 1, 1),
        ("city", "West", "Bandung", None, 20, 2, 1, 1),
        ("region", "West", None, None, 20, 2, 1, 1),
        *((level, None, None, None, 10, 1, 1, 1) for level in ("city", "region")),
        ("chain", None, None, None, 30, 3, 2, 1),
    ]
    assert_same_rows(result_df, expected)


def test_anomaly_requires_over_five_deviations_and_eight_observations(run):
    baseline = ["9", "9", "9", "10", "10", "11", "11"]
    monday_totals = {
        "at five": [*baseline, "15"],
        "beyond": [*baseline, "15.01"],
        "seven peers": [*baseline[1:], "99"],
    }
    sales = [
        make_sale_on_day(7 * week, store=store, total=total)
        for store, totals in monday_totals.items()
        for week, total in enumerate(totals)
    ]
    assert_same_rows(
        run("store_sales_anomalies", sales),
        [("beyond", day(49), Decimal("15.01"), 10.0, 1.0, 5.01)],
    )


def test_store_inactivity_requires_seven_days_without_sales(run):
    sales = [
        make_sale_on_day(0),
        make_sale_on_day(7, quantity=0),
        make_sale_on_day(15),
        make_sale_on_day(8, store="S2"),
        make_sale_on_day(9, store="S3"),
    ]
    expected = [("S1", day(8), day(14), 7, False), ("S2", day(9), day(15), 7, True)]
    assert_same_rows(run("store_silent_spells", sales), expected)


def test_duplicate_product_counts_in_both_categories(run):
    products = [("P1", None, " Tea ", "Hot", None), ("P1", None, " ", None, None)]
    result_df = run(
        "category_monthly_sales",
        [make_sale(), make_sale(product=None, total="20")],
        products_raw=products,
    )
    expected = [
        ("Tea", "Hot", 10, 1, 1, 0.25),
        ("", None, 10, 1, 1, 0.25),
        (None, None, 20, 1, 0, 0.5),
    ]
    assert_same_rows(result_df, [(JANUARY, *row) for row in expected])


def test_top_products_are_net_of_returns_and_break_ties_by_code_point(run):
    sales = [make_sale(product=product) for product in "abcDEF"] + [
        make_sale(product="D", quantity=-1, total="-1")
    ]
    top_products_df = run("top_products_per_store", sales).select(
        "sales_rank", "product_id"
    )
    assert_same_rows(top_products_df, enumerate("EFabc", 1))


@pytest.mark.parametrize(
    "totals, classes", [(("80", "15", "5"), "ABC"), (("79.99", "15", "5.01"), "AAB")]
)
def test_abc_classes_change_at_exactly_80_and_95_percent(run, totals, classes):
    sales = [
        make_sale(product=f"P{i}", total=total)
        for i, total in enumerate([*totals, "0"])
    ]
    assert_same_rows(
        run("product_abc_classes", sales).select("sales_rank", "abc_class"),
        enumerate(classes, 1),
    )


def test_list_price_is_max_price_in_latest_priced_snapshot(run):
    prices = [
        make_list_price(day(1), "5"),
        make_list_price(day(1), "6.245"),
        make_list_price(day(2), None),
        make_list_price(day(4), "99"),
    ]
    result_df = run(
        "list_price_discounts",
        [
            make_sale_on_day(0),
            make_sale_on_day(1, quantity=2),
            make_sale_on_day(3, quantity=2),
        ],
        product_snapshots=prices,
    )
    assert_same_rows(result_df, [("P1", JANUARY, 2, 1, 25, 20, 5, 0.2)])


def test_promotion_uses_5_percent_discount_threshold_and_eight_week_lookback(run):
    sales = [
        make_sale_on_day(0, quantity=9, total="90"),
        make_sale_on_day(7, total="9.51"),
        make_sale_on_day(20, quantity=3, total="30.49"),
    ]
    sales += [
        make_sale_on_day(21, total="1"),
        *(make_sale_on_day(offset, quantity=4, total="38") for offset in (63, 69)),
        make_sale_on_day(140, total="1"),
    ]
    result_df = run(
        "promotion_uplift", sales, product_snapshots=[make_list_price(JANUARY, "10")]
    )
    expected = [
        (21, 1, 1, 10, 3, 3 / 13, 3 / 130),
        (63, 8, 76, 80, 2, 4.0, 3.8),
        (140, 1, 1, 10, 0, None, None),
    ]
    assert_same_rows(
        result_df, [("P1", day(offset), *row) for offset, *row in expected]
    )


def test_elasticity_requires_30_line_items_and_5_percent_price_spread(run):
    def make_product_sales(product, low_price_count, high_price_total):
        return [
            make_sale(product=product, quantity=3, total="10")
        ] * low_price_count + [
            make_sale(product=product, quantity=2, total=high_price_total)
        ]

    slope = math.log(2 / 3) / math.log(1.05)
    expected = [("fit", 30, 10 / 3, 3.5, slope, math.log(2) - slope * math.log(3.5))]
    sales = (
        make_product_sales("fit", 29, "7")
        + make_product_sales("few", 28, "7")
        + make_product_sales("flat", 29, "6.99")
    )
    assert_same_rows(run("price_elasticity", sales), expected)


def test_equal_values_get_equal_rfm_scores(run):
    spend = {"a": "1", "b": "2", "c": "2", "d": "3", "e": "4", WALK_IN_CUSTOMER: "9"}
    sales = [
        make_sale_on_day(offset, customer=customer, total=total)
        for offset, (customer, total) in enumerate(spend.items())
    ]
    scores_df = run(
        "rfm_scores",
        sales,
        customers_raw=[(customer, None, None, None, None) for customer in spend],
    )
    assert_same_rows(
        scores_df.select("customer_id", "rfm_code"),
        zip("abcde", ["111", "212", "312", "414", "515"]),
    )


def test_cohort_uses_earliest_signup_month(run):
    signups = [
        ("C1", date(2025, 1, 20)),
        ("C1", MARCH),
        ("idle", JANUARY),
        ("undated", None),
    ]
    sales = [
        make_sale(day="2024-12-31"),
        make_sale(day="2025-01-01"),
        make_sale(day="2025-02-01", quantity=-1),
    ]
    sales += [make_sale(day="2025-03-31")] * 2
    result_df = run(
        "signup_cohort_retention",
        sales,
        customers_raw=[
            (customer, None, None, None, signup_date)
            for customer, signup_date in signups
        ],
    )
    assert_same_rows(
        result_df, [(JANUARY, 0, 2, 1, 0.5, 10), (JANUARY, 2, 2, 1, 0.5, 20)]
    )


def test_customers_are_classified_as_new_retained_lapsed_or_reactivated(run):
    visits = [("a", 1), ("b", 1), ("a", 2), (WALK_IN_CUSTOMER, 3), ("b", 4), ("c", 4)]
    sales = [
        make_sale(day=f"2025-0{month}-15", customer=customer)
        for customer, month in visits
    ]
    expected = [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 1, 0, 1, 0, 1),
        (MARCH, 0, 0, 0, 0, 1),
        (APRIL, 2, 1, 0, 1, 0),
    ]
    assert_same_rows(run("monthly_customer_movement", sales), expected)


def test_customer_is_overdue_after_more_than_twice_median_interval(run):
    dates_by_customer = {
        "on time": ["06-21", "06-21", "06-23", "06-26", "07-01"],
        "late": ["06-20", "06-22", "06-25"],
    }
    sales = [
        make_sale(day=f"2025-{month_day}", customer=customer)
        for customer, dates in dates_by_customer.items()
        for month_day in dates
    ]
    expected = [
        ("on time", 3, 2.5, 2.5, 3, 5, False),
        ("late", 3, 2.5, 2.5, 3, 6, True),
    ]
    assert_same_rows(run("purchase_intervals", sales), expected)


def test_home_store_is_ranked_by_line_count_and_favorite_product_by_units(run):
    sales = [
        make_sale(store="b", product="few"),
        make_sale(store="a", product="few"),
        make_sale(store="b", quantity=-1),
    ]
    sales += [
        make_sale(store=None, product="many", quantity=3),
        make_sale(customer="C2", store=None, product=None),
    ]
    expected = [
        ("C1", 3, 2, 2, "a", 1 / 3, "many", 3),
        ("C2", 1, 0, 0, None, None, None, None),
    ]
    assert_same_rows(run("customer_preferences", sales), expected)


def test_customer_in_two_cities_counts_once_in_gender_rollup(run):
    customers = [("C1", None, " f", "Bandung", None), ("C1", None, "F", "Bogor", None)]
    expected = [
        *(("gender_city", "F", city, 10, 1, 1, 10.0) for city in ("Bandung", "Bogor")),
        *(("city", None, city, 10, 1, 1, 10.0) for city in ("Bandung", "Bogor")),
        ("gender", "F", None, 20, 1, 1, 20.0),
        ("all", None, None, 20, 1, 1, 20.0),
    ]
    assert_same_rows(
        run("customer_group_sales", [make_sale()], customers_raw=customers), expected
    )


def test_order_value_percentiles_are_not_interpolated(run):
    sales = [make_sale(f"T{value}", total=str(value)) for value in range(1, 11)] + [
        make_sale("T10", total="0.005")
    ] * 2
    expected = [("S1", 10, 1.2, 5.502, 5, 9, Decimal("10.02"), Decimal("10.02"))]
    assert_same_rows(run("order_value_distribution", sales), expected)


def test_return_matches_only_latest_purchase_date(run):
    sales = [
        make_sale_on_day(0, quantity=-1),
        make_sale_on_day(1, quantity=9),
        make_sale_on_day(2),
        make_sale_on_day(2),
        make_sale_on_day(2, quantity=-2),
        make_sale_on_day(5, quantity=-3),
    ]
    expected = [
        ("C1", "P1", day(0), 1, None, None, None, "no_purchase"),
        ("C1", "P1", day(2), 2, day(2), 2, 0, "matched"),
        ("C1", "P1", day(5), 3, day(2), 2, 3, "excess"),
    ]
    assert_same_rows(run("return_matching", sales), expected)


@pytest.mark.parametrize(
    "name",
    """dimension_key_audit product_abc_classes top_products_per_store same_store_growth store_sales_anomalies
    order_value_distribution approx_order_value_quantiles list_price_discounts price_elasticity churn_scores
    customer_spend_forecast store_sales_forecast signup_cohort_retention suspicious_transactions""".split(),
)
def test_jobs_that_bypass_fact_table_accept_18_digit_amounts(run, name):
    sales = [
        make_sale_on_day(7 * week - 371, receipt=f"T{week}", total=str(10 + week % 3))
        for week in range(80)
    ]
    tables = {
        "customers_raw": [("C1", None, None, None, JANUARY)],
        "product_snapshots": [make_list_price(JANUARY, "10")],
    }
    assert run(
        name, [*sales, make_sale_on_day(0, total="100000000000000000.125")], **tables
    ).collect()
