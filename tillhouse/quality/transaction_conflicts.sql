SELECT transaction_id, count(*) AS line_count, count(*) - count(DISTINCT line) AS surplus_lines,
       count(DISTINCT transaction_date) AS date_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT store_id) AS store_count
FROM sales_transaction_raw line
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING surplus_lines > 0 OR date_count > 1 OR customer_count > 1 OR store_count > 1
