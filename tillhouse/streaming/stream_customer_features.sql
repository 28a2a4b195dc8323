SELECT DISTINCT customer_id, frequency, monetary, last_transaction_date, recency_days, avg_order_value
FROM $customer_features
WHERE frequency IS NOT NULL
