SELECT DISTINCT transaction_id AS basket, product_id AS item
FROM sales_transaction_raw
WHERE quantity > 0 AND transaction_id IS NOT NULL AND product_id IS NOT NULL
