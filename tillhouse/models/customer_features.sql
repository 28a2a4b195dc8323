SELECT customer_id, customer_name, signup_date AS customer_signup_date,
       CAST(date_diff('day', signup_date, DATE '2025-07-01') AS INTEGER) AS customer_tenure_days,
       frequency, monetary, last_transaction_date,
       CAST(date_diff('day', last_transaction_date, DATE '2025-07-01') AS INTEGER) AS recency_days,
       CAST(monetary AS DOUBLE) / nullif(frequency, 0) AS avg_order_value
FROM customers_raw
LEFT JOIN (
    SELECT customer_id, count(DISTINCT transaction_id) AS frequency,
           CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS monetary, max(transaction_date) AS last_transaction_date
    FROM $fact_sales
    GROUP BY ALL
) USING (customer_id)
