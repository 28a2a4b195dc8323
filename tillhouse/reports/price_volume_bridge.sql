WITH sold AS (
    SELECT product_id, month, sum(amount) AS sales, sum(quantity) AS units
    FROM $priced_lines
    WHERE quantity > 0 AND product_id IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), month_before AS (
    SELECT product_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, sales AS earlier, units AS earlier_units
    FROM sold
), paired AS (
    SELECT *, 0.01 * (CAST(earlier * 100 AS HUGEINT) * (units - earlier_units) // earlier_units) AS volume
    FROM sold FULL JOIN month_before USING (product_id, month)
)
SELECT month, CAST(sum(earlier) AS DECIMAL(28, 2)) AS prior_sales,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(28, 2)) AS volume_effect,
       CAST(coalesce(sum(sales - earlier - volume), 0) AS DECIMAL(28, 2)) AS price_effect,
       CAST(coalesce(sum(sales) FILTER (earlier IS NULL), 0) AS DECIMAL(28, 2)) AS gained_sales,
       CAST(coalesce(sum(earlier) FILTER (sales IS NULL), 0) AS DECIMAL(28, 2)) AS lost_sales,
       CAST(sum(sales) AS DECIMAL(28, 2)) AS current_sales
FROM paired
GROUP BY month
HAVING prior_sales IS NOT NULL AND current_sales IS NOT NULL
