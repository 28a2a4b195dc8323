WITH fact AS $fact_sales
SELECT date,
       CAST(sum(gross_sales) FILTER (transaction_date > date - 7) AS DECIMAL(28, 2)) AS sales_7d,
       CAST(sum(gross_sales) FILTER (transaction_date > date - 28) AS DECIMAL(28, 2)) AS sales_28d,
       CAST(sum(gross_sales) FILTER (transaction_date >= date_trunc('month', date)) AS DECIMAL(28, 2)) AS sales_mtd,
       count(DISTINCT customer_id) FILTER (transaction_date > date - 28) AS customers_28d
FROM (SELECT DISTINCT transaction_date AS date FROM fact)
JOIN fact ON transaction_date BETWEEN date - 31 AND date
GROUP BY date
