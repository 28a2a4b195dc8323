"""Mart views: a star schema with the sales fact and three dimensions.

Dimensions are not deduplicated. An id that appears twice produces two fact rows for each of its sales,
and a sale with a null or unmatched id is kept as one row with null attributes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators.joins import suits_hash_join

CUSTOMER_DIMENSION_VIEW = "SELECT * FROM {stg_customers}"

PRODUCT_DIMENSION_VIEW = """
SELECT product_id, product_name, product_category AS category,
       product_sub_category AS sub_category, product_price AS price
FROM {stg_products}
"""

STORE_DIMENSION_VIEW = (
    "SELECT store_id, store_name, city AS store_city, store_region FROM {stg_stores}"
)

# Gross sales are quantity times unit price. Whenever the unit price is defined, this equals the line total,
# which is exact to the cent. Spark broadcasts dimensions within the broadcast threshold; for larger ones it
# shuffles and splits the partitions skewed by hot and null keys.
SALES_FACT_VIEW = """
SELECT /* hints */ transaction_id, transaction_date, customer_id, product_id, store_id, quantity, unit_price,
       CASE WHEN quantity <> 0 THEN total_price END AS gross_sales,
       customer_name, product_name, store_name, store_city, store_region
FROM {stg_sales_transaction}
LEFT JOIN {dim_customer} c USING (customer_id)
LEFT JOIN {dim_product} p USING (product_id)
LEFT JOIN {dim_store} s USING (store_id)
"""


def plan_fact_view(query: str, read: Callable[[str], DataFrame]) -> str:
    """Add shuffle hash join hints for dimensions too large to broadcast, to avoid sorting the sales lines.

    Sizes are checked each time the view is defined, which happens after every load. The hints never affect the result.
    """
    dimensions = {
        "c": read("dim_customer").select("customer_id", "customer_name"),
        "p": read("dim_product").select("product_id", "product_name"),
        "s": read("dim_store"),
    }
    aliases = [
        alias for alias, dimension in dimensions.items() if suits_hash_join(dimension)
    ]
    return query.replace(
        "/* hints */", f"/*+ SHUFFLE_HASH({', '.join(aliases)}) */" if aliases else ""
    )
