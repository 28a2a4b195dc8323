WITH days AS (
    SELECT store_id, transaction_date AS date, CAST(sum(gross) AS DECIMAL(30, 4)) AS sales
    FROM $priced_lines
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL AND gross IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, count(*) OVER peers AS peer_count, median(sales) OVER peers AS middle
    FROM days WINDOW peers AS (PARTITION BY store_id, dayofweek(date))
), spread AS (
    SELECT *, median(abs(sales - middle)) OVER (PARTITION BY store_id, dayofweek(date)) AS deviation FROM centred
)
SELECT store_id, date, CAST(sales AS DECIMAL(28, 2)) AS total_sales, CAST(middle AS DOUBLE) AS median_sales,
       CAST(deviation AS DOUBLE) AS median_deviation, CAST(sales - middle AS DOUBLE) / deviation AS score
FROM spread
WHERE peer_count >= 8 AND deviation > 0 AND abs(sales - middle) > 5 * deviation
