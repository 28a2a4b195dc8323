WITH months AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
           count(DISTINCT customer_id) AS unique_customers,
           if(total_qty > 0, CAST(total_sales AS DOUBLE) / total_qty, NULL) AS avg_price_per_unit,
           CAST(total_sales AS DOUBLE) / nullif(count(DISTINCT transaction_id), 0) AS avg_order_value
    FROM $fact_sales
    WHERE transaction_date IS NOT NULL
    GROUP BY month
)
SELECT m.*, CAST(m.total_sales - p.total_sales AS DOUBLE) / p.total_sales AS mom_growth,
       CAST(m.total_sales - y.total_sales AS DOUBLE) / y.total_sales AS yoy_growth
FROM months m
LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH AND p.total_sales > 0
LEFT JOIN months y ON y.month = m.month - INTERVAL 12 MONTH AND y.total_sales > 0
