"""Staging views: raw rows under the warehouse's names and types. No row is dropped or merged.

``{name}`` stands for a raw table or another model. ``trim`` removes only U+0020, so tabs, line
breaks and no-break spaces stay, and a value of spaces becomes the empty string.
"""

CUSTOMERS_VIEW = """
SELECT customer_id, customer_name, upper(trim(gender)) AS customer_gender,
       trim(city) AS customer_city, signup_date AS customer_signup_date
FROM {customers_raw}
"""

PRODUCTS_VIEW = """
SELECT product_id, product_name, trim(category) AS product_category,
       trim(sub_category) AS product_sub_category, price AS product_price
FROM {products_raw}
"""

STORES_VIEW = (
    "SELECT store_id, store_name, city, region AS store_region FROM {stores_raw}"
)

# The cast rounds half away from zero, and fails on totals with more than 16 integer digits.
SALES_VIEW = """
SELECT *, try_divide(double(total_price), quantity) AS unit_price
FROM (
    SELECT transaction_id, customer_id, product_id, store_id, transaction_date, quantity,
           CAST(total_price AS DECIMAL(18, 2)) AS total_price
    FROM {sales_transaction_raw}
)
"""
