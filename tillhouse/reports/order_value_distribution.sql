WITH orders AS (
    SELECT store_id, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28, 2)) AS value,
           100 * count(*) OVER (PARTITION BY store_id ORDER BY sum(amount)) // count(*) OVER (PARTITION BY store_id)
               AS percent_reached
    FROM $priced_lines WHERE quantity > 0 AND transaction_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY store_id, transaction_id
)
SELECT store_id, count(*) AS order_count, avg(lines) AS avg_lines, CAST(sum(value) AS DOUBLE) / count(*) AS avg_value,
       min(value) FILTER (percent_reached >= 50) AS p50, min(value) FILTER (percent_reached >= 90) AS p90,
       min(value) FILTER (percent_reached >= 99) AS p99, max(value) AS max_value
FROM orders
GROUP BY store_id
