SELECT as_of, customer_id, count(DISTINCT transaction_id) AS frequency,
       CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS monetary, max(transaction_date) AS last_transaction_date,
       CAST(as_of - last_transaction_date AS INTEGER) AS recency_days,
       CAST(monetary AS DOUBLE) / nullif(frequency, 0) AS avg_order_value
FROM (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) AS as_of)
JOIN $fact_sales ON transaction_date < as_of
WHERE customer_id IN (SELECT customer_id FROM customers_raw)
GROUP BY as_of, customer_id
