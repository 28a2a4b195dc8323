SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS row_count,
       count(DISTINCT transaction_id) AS transactions, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_qty
FROM $fact_sales
GROUP BY month
