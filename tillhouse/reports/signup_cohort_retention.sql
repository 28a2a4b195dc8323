WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers_raw WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_sales
FROM $priced_lines JOIN members USING (customer_id)
WHERE quantity > 0 AND transaction_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
