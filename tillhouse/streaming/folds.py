"""Live tables stored as changelogs, and the queries that compact each changelog into its current rows.

Any contiguous range of a changelog can be compacted in advance without changing the result, which keeps it small.
"""

# Each change holds the customer's running totals and the number of receipts first seen in its batch.
CURRENT_FEATURES_VIEW = """
SELECT *, if(frequency > 0, double(monetary) / frequency, NULL) AS avg_order_value
FROM (
    SELECT customer_id, max_by(monetary, batch_id) AS monetary,
           max(last_transaction_date) AS last_transaction_date, sum(frequency) AS frequency
    FROM {changes} GROUP BY customer_id
)
"""

# Keep each customer's entire record from the latest delivery, breaking ties by highest file_id, then record_no.
CURRENT_CUSTOMERS_VIEW = """
SELECT winner.*
FROM (
    SELECT max(struct(delivered_at, file_id, record_no, customer_id, customer_name, gender, city, signup_date)) winner
    FROM {changes} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

# Each view reads from the changelog table ``<view name>_changes``.
LIVE_VIEWS = {
    "live.customer_features": CURRENT_FEATURES_VIEW,
    "live.customers": CURRENT_CUSTOMERS_VIEW,
}
