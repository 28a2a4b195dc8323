WITH lags AS (
    SELECT store_id, CAST(CAST(delivered_at AS DATE) - transaction_date AS INTEGER) AS lag
    FROM $ingest_sales_deliveries JOIN deliveries USING (file_id)
    WHERE transaction_date IS NOT NULL AND file_id NOT IN (SELECT file_id FROM $resent_deliveries)
), placed AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY store_id ORDER BY lag) // count(*) OVER (PARTITION BY store_id) AS share
    FROM lags
)
SELECT store_id, count(*) AS line_count, avg(lag) AS mean_days, min(lag) FILTER (share >= 50) AS p50_days,
       min(lag) FILTER (share >= 95) AS p95_days, max(lag) AS max_days
FROM placed
GROUP BY store_id
