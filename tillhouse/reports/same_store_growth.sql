WITH trade AS (
    SELECT store_id, month, sum(gross) AS sales
    FROM $priced_lines
    WHERE store_id IS NOT NULL AND month IS NOT NULL AND gross IS NOT NULL
    GROUP BY ALL
)
SELECT month, count(sales + earlier) AS comparable_stores,
       CAST(sum(sales) FILTER (earlier IS NOT NULL) AS DECIMAL(28, 2)) AS current_sales,
       CAST(sum(earlier) FILTER (sales IS NOT NULL) AS DECIMAL(28, 2)) AS prior_sales,
       if(prior_sales > 0, CAST(current_sales - prior_sales AS DOUBLE) / prior_sales, NULL) AS growth,
       CAST(coalesce(sum(sales) FILTER (earlier IS NULL), 0) AS DECIMAL(28, 2)) AS gained_sales,
       CAST(coalesce(sum(earlier) FILTER (sales IS NULL), 0) AS DECIMAL(28, 2)) AS lost_sales
FROM trade
FULL JOIN (SELECT store_id, CAST(month + INTERVAL 12 MONTH AS DATE) AS month, sales AS earlier FROM trade)
    USING (store_id, month)
GROUP BY month
HAVING comparable_stores > 0
