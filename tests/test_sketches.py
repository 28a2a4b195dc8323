"""Tests that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from tests.support import query
from tillhouse.sketches import customers, monthly


def generate_sales(spark, num_rows, **columns):
    """Generate sales too large for a sketch to count exactly; ``columns`` are SQL expressions over the row ``id``."""
    defaults = {
        "transaction_date": "DATE '2025-01-15'",
        "quantity": "1",
        "total_price": "1.00",
    }
    return spark.range(num_rows).withColumns(
        {name: expr(value) for name, value in (defaults | columns).items()}
    )


def test_unique_customers_within_error_bound_at_every_level(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT ['store_month', 'store', 'month', 'all'][1 + grouping(store_id, month)], store_id, month,
               count(*), count(DISTINCT customer_id)
        FROM $priced_lines WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (store_id, month) HAVING count(*) > 0
        """,
    )
    result = customers.approx_unique_customers(spark, data_dir)
    estimates = {row[:3]: row[3:] for row in result.collect()}
    assert result.columns == [
        "level",
        "store_id",
        "month",
        "line_count",
        "approx_customers",
    ]
    assert len(estimates) == len(exact)
    for *group, exact_lines, exact_customers in exact:
        line_count, estimate = estimates[tuple(group)]
        assert line_count == exact_lines
        assert abs(estimate - exact_customers) <= max(0.05 * exact_customers, 1)


def test_rollup_levels_read_only_stored_sketches(spark, awkward_dir, tmp_path):
    result = customers.approx_unique_customers(spark, awkward_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in result.inputFiles())


def test_sketch_size_is_bounded_and_shared_customers_are_counted_once(spark):
    sales = generate_sales(
        spark, 600_000, customer_id="string(id % 200000)", store_id="string(id % 3)"
    )
    sketches = customers.summarize_store_months(sales)
    assert sketches.agg(F.max(length("customers"))).first()[0] < 17_000
    assert all(
        abs(row.approx_customers - 200_000) < 6_000
        for row in customers.estimate_customers(sketches).collect()
    )


def assert_overlaps_close(result, customers_by_store):
    estimates = {row[:2]: row[2:] for row in result.collect()}
    assert result.count() == len(estimates)
    assert sorted(estimates) == list(combinations(sorted(customers_by_store), 2))
    for (a, b), (approx_intersection, approx_union) in estimates.items():
        intersection = len(customers_by_store[a] & customers_by_store[b])
        union = len(customers_by_store[a] | customers_by_store[b])
        assert abs(approx_union - union) <= 0.05 * union
        assert abs(
            approx_intersection - intersection
        ) <= 0.001 * union + 0.05 * math.sqrt(intersection * union)


def test_store_overlap_within_error_bound_for_every_pair(spark, data_dir):
    stores = query(
        data_dir,
        """
        SELECT store_id, list(customer_id) FROM sales_transaction_raw
        WHERE store_id IS NOT NULL AND customer_id <> '000000000' GROUP BY ALL
        """,
    )
    assert_overlaps_close(
        customers.approx_store_overlap(spark, data_dir),
        {s: set(ids) for s, ids in stores},
    )


def test_store_overlap_when_customers_exceed_sketch_capacity(spark):
    sales = generate_sales(
        spark,
        400_000,
        store_id="string(id div 100000)",
        customer_id="string(id - id div 100000 * 55000)",
    )
    customers_by_store = {
        str(store): set(range(store * 45_000, store * 45_000 + 100_000))
        for store in range(4)
    }
    assert_overlaps_close(customers.estimate_store_overlaps(sales), customers_by_store)


def test_order_value_quantiles_within_rank_error(spark, data_dir):
    values_by_month = dict(
        query(
            data_dir,
            """
            SELECT month, list(value ORDER BY value) FROM (
                SELECT month, sum(amount) AS value FROM $priced_lines
                WHERE quantity > 0 AND transaction_id IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL
                GROUP BY month, transaction_id
            ) GROUP BY month
            """,
        )
    )
    rows = monthly.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row.month for row in rows) == sorted(values_by_month)
    for month, order_count, *estimates in rows:
        values = values_by_month[month]
        assert order_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * order_count + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * order_count - 1
            )


def test_frequent_products_within_error_bound(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT month, product_id, count(*), sum(count(*)) OVER (PARTITION BY month) FROM $priced_lines
        WHERE quantity > 0 AND product_id IS NOT NULL AND month IS NOT NULL GROUP BY month, product_id
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in monthly.approx_frequent_products(spark, data_dir).collect()
    }
    for month, product, exact_lines, total_lines in exact:
        if (month, product) not in estimates:
            assert exact_lines < 0.005 * total_lines
            continue
        approx_lines, month_lines = estimates.pop((month, product))
        assert month_lines == total_lines
        assert exact_lines >= 0.004 * total_lines
        assert abs(approx_lines - exact_lines) <= 0.001 * total_lines
    assert not estimates


def test_frequent_products_when_catalog_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 252 = 1 THEN 'just out' ELSE string(id) END"
    (row,) = monthly.estimate_frequent_products(
        generate_sales(spark, 500_000, product_id=product_expr)
    ).collect()
    assert row.product_id == "just in"
    assert abs(row.approx_lines - 2_500) <= 500
