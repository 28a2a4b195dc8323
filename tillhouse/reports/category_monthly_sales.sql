WITH categories AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, category, sub_category,
           CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
           count(DISTINCT product_id) AS product_count
    FROM $fact_with_attributes
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(sum(total_sales) OVER m > 0, CAST(total_sales AS DOUBLE) / sum(total_sales) OVER m, NULL) AS share_of_month
FROM categories WINDOW m AS (PARTITION BY month)
