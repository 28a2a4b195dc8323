WITH gaps AS (
    SELECT customer_id, transaction_date,
           transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM $personal_purchases WHERE transaction_date < DATE '2025-07-01'
    GROUP BY customer_id, transaction_date
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(DATE '2025-07-01' - max(transaction_date) AS INTEGER) AS days_since_last,
       days_since_last > 2 * median_gap_days AS overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
