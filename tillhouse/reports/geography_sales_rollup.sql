SELECT CASE grouping(store_region, store_city, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'chain' END AS level,
       store_region, store_city, store_id,
       CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT customer_id) AS unique_customers
FROM $fact_sales
GROUP BY ROLLUP (store_region, store_city, store_id)
HAVING count(*) > 0
