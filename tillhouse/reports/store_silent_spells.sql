WITH active AS (
    SELECT DISTINCT store_id, transaction_date AS day
    FROM sales_transaction_raw WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
), calendar AS (
    SELECT store_id,
           CAST(unnest(generate_series(min(day), (SELECT max(day) FROM active), INTERVAL 1 DAY)) AS DATE) AS day
    FROM active GROUP BY store_id
), silent AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS spell
    FROM calendar ANTI JOIN active USING (store_id, day)
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS silent_days,
       max(day) = (SELECT max(day) FROM active) AS ongoing
FROM silent
GROUP BY store_id, spell
HAVING count(*) >= 7
