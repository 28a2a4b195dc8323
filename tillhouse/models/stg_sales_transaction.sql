SELECT transaction_id, customer_id, product_id, store_id, transaction_date, quantity,
       CAST(round(s.total_price, 2) AS DECIMAL(18, 2)) AS total_price,
       CAST(round(s.total_price, 2) AS DOUBLE) / nullif(quantity, 0) AS unit_price
FROM sales_transaction_raw s
