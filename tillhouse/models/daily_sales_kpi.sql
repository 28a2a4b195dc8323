SELECT transaction_date AS date,
       CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_qty,
       count(DISTINCT customer_id) AS unique_customers,
       if(total_qty > 0, CAST(total_sales AS DOUBLE) / total_qty, NULL) AS avg_price_per_unit,
       CAST(total_sales AS DOUBLE) / nullif(count(DISTINCT transaction_id), 0) AS avg_order_value
FROM $fact_sales
GROUP BY transaction_date
