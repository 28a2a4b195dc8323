"""Analytics models: daily KPIs, the daily store ranking and customer features.

All three are equivalent to aggregating the sales fact directly, including the fan-out from duplicate
dimension ids, but are computed from weighted sales lines. See :mod:`tillhouse.models.star`.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    current_date,
    datediff,
    desc_nulls_first,
    lit,
    rank,
)

from tillhouse.functions.measures import TOTAL_MONEY, safe_divide
from tillhouse.models.star import (
    CUSTOMER,
    PRODUCT,
    STORE,
    StarSchema,
    fact_sales_sum,
    fact_totals,
    find_duplicate_ids,
    join_multiplicity,
)
from tillhouse.operators.joins import is_small, lookup

# Two distinct counts in one aggregate would triple the rows before the shuffle. Instead, the sums are
# computed with the distinct customers, and receipts are counted in a separate two-column scan.
# The duplicate ids are derived columns so that, if too large to broadcast, they get a dedicated shuffle,
# which AQE needs to split a skewed key. See plan_kpi_view for when they are broadcast.
DAILY_KPI_VIEW = """
WITH repeated_customers AS (
    SELECT if(count(*) > 1, customer_id, NULL) AS id, count(*) AS listed
    FROM {dim_customer} GROUP BY customer_id
), repeated_products AS (
    SELECT if(count(*) > 1, product_id, NULL) AS id, count(*) AS listed
    FROM {dim_product} GROUP BY product_id
), repeated_stores AS (
    SELECT if(count(*) > 1, store_id, NULL) AS id, count(*) AS listed
    FROM {dim_store} GROUP BY store_id
), lines AS (
    SELECT /* hints */ transaction_date, customer_id, quantity, if(quantity <> 0, total_price, NULL) AS gross,
           coalesce(p.listed, 1) * coalesce(s.listed, 1) AS copies
    FROM {stg_sales_transaction}
    LEFT JOIN repeated_products p ON product_id = p.id
    LEFT JOIN repeated_stores s ON store_id = s.id
), customer_days AS (
    SELECT transaction_date, customer_id, sum(gross * copies) AS sales, sum(quantity * copies) AS units
    FROM lines GROUP BY transaction_date, customer_id
), parts AS (
    SELECT transaction_date, sales * coalesce(listed, 1) AS sales, units * coalesce(listed, 1) AS units,
           customer_id, 0 AS receipts
    FROM customer_days LEFT JOIN repeated_customers ON customer_id = id
    UNION ALL
    SELECT transaction_date, NULL, NULL, NULL, 1
    FROM (SELECT DISTINCT transaction_date, transaction_id FROM {stg_sales_transaction})
    WHERE transaction_id IS NOT NULL
), days AS (
    SELECT transaction_date AS date, CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales,
           sum(units) AS total_qty, count(customer_id) AS unique_customers, sum(receipts) AS receipts
    FROM parts GROUP BY transaction_date
)
SELECT date, total_sales, total_qty, unique_customers,
       if(total_qty > 0, double(total_sales) / total_qty, NULL) AS avg_price_per_unit,
       try_divide(double(total_sales), receipts) AS avg_order_value
FROM days
ORDER BY date NULLS LAST
"""

STORE_DAY_COLUMNS = ("date", "store_id", "store_name", "store_city")


def plan_kpi_view(query: str, read: Callable[[str], DataFrame]) -> str:
    """Add broadcast hints for the duplicate product and store ids when they are small, as they nearly always are.

    Spark estimates them at the size of the full dimension and would otherwise shuffle all sales. Sizes are
    measured each time the view is defined, which happens after every load. The hints never affect the result.
    """
    dimensions = {"p": (PRODUCT, "dim_product"), "s": (STORE, "dim_store")}
    aliases = [
        alias
        for alias, (key, name) in dimensions.items()
        if is_small(find_duplicate_ids(read(name), key))
    ]
    return query.replace(
        "/* hints */", f"/*+ BROADCAST({', '.join(aliases)}) */" if aliases else ""
    )


def aggregate_store_days(star: StarSchema) -> DataFrame:
    """Aggregate sales and units by date and store id, before joining the store dimension."""
    lines = star.lines(CUSTOMER, PRODUCT)
    return lines.groupBy(col("transaction_date").alias("date"), STORE).agg(
        *fact_totals()
    )


def join_store_attributes(totals: DataFrame, star: StarSchema) -> DataFrame:
    """Join daily store totals to the store dimension, producing one row per distinct store name and city."""
    return lookup(
        totals, star.listings(STORE, "store_name", "store_city"), STORE, "left"
    ).select(
        *STORE_DAY_COLUMNS,
        (col("total_sales") * join_multiplicity())
        .cast(TOTAL_MONEY)
        .alias("total_sales"),
        (col("total_qty") * join_multiplicity()).alias("total_qty"),
    )


def rank_stores(daily_totals: DataFrame) -> DataFrame:
    """Rank stores by sales within each day. Ties share a rank and leave a gap; null totals rank first."""
    date_window = Window.partitionBy("date").orderBy(desc_nulls_first("total_sales"))
    return daily_totals.withColumn(
        "sales_rank_in_day", rank().over(date_window).cast("long")
    )


def store_ranking(star: StarSchema) -> DataFrame:
    """Return each store's daily sales, units and rank, unordered."""
    return rank_stores(join_store_attributes(aggregate_store_days(star), star))


def customer_totals(star: StarSchema) -> DataFrame:
    """Aggregate receipt count, spend and last sale date by customer id, before joining the customer dimension.

    The distinct count shuffles by customer and receipt first, which avoids skew from the walk-in customer.
    """
    lines = star.lines(PRODUCT, STORE).filter(col(CUSTOMER).isNotNull())
    return lines.groupBy(CUSTOMER).agg(
        count_distinct("transaction_id").alias("frequency"),
        fact_sales_sum().alias("spend"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def purchase_feature_columns(as_of: Column) -> list[Column]:
    """Return the five purchase features, derived from customer totals and the dimension row count ``listed``."""
    monetary = (col("spend") * col("listed")).cast(TOTAL_MONEY)
    return [
        col("frequency"),
        monetary.alias("monetary"),
        col("last_transaction_date"),
        datediff(as_of, "last_transaction_date").alias("recency_days"),
        safe_divide(monetary, "frequency").alias("avg_order_value"),
    ]


def as_of_or_today(as_of: date | None) -> Column:
    """Return ``as_of`` as a column, defaulting to the session's current date."""
    return current_date() if as_of is None else lit(as_of)


def compute_customer_features(star: StarSchema, as_of: date | None = None) -> DataFrame:
    """Compute recency, frequency and spend for customer ids in the dimension that have sales, one row per id."""
    totals = customer_totals(star).join(star.listings(CUSTOMER), CUSTOMER)
    return totals.select(CUSTOMER, *purchase_feature_columns(as_of_or_today(as_of)))


def customer_feature_table(star: StarSchema, as_of: date | None = None) -> DataFrame:
    """Return tenure and purchase features per customer dimension row. Purchase features are null without sales."""
    customers = star.customers.select(
        CUSTOMER,
        "customer_name",
        "customer_signup_date",
        datediff(as_of_or_today(as_of), "customer_signup_date").alias(
            "customer_tenure_days"
        ),
    )
    return lookup(customers, compute_customer_features(star, as_of), CUSTOMER, "left")
