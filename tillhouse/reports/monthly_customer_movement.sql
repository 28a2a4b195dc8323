WITH customers AS (SELECT customer_id, list(DISTINCT month) AS months FROM $personal_purchases GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH))::DATE AS month
    FROM customers
), states AS (
    SELECT month, month IN months AS active, CAST(month - INTERVAL 1 MONTH AS DATE) IN months AS was_active,
           month = list_min(months) AS is_new
    FROM calendar JOIN customers ON month >= list_min(months)
)
SELECT month, count(*) FILTER (active) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (active AND was_active) AS retained_customers,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returning_customers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_customers
FROM states
GROUP BY month
