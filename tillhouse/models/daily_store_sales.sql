SELECT transaction_date AS date, store_id, store_name, store_city,
       CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
       rank() OVER (PARTITION BY transaction_date ORDER BY sum(gross_sales) DESC NULLS FIRST) AS sales_rank_in_day
FROM $fact_sales
GROUP BY transaction_date, store_id, store_name, store_city
