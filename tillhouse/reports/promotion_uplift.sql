WITH weeks AS (
    SELECT product_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(28, 2)) AS paid,
           CAST(sum(quantity * list_price) AS DECIMAL(28, 2)) AS list_value,
           list_value > 0 AND paid <= 0.95 * list_value AS promoted
    FROM $list_priced_lines WHERE list_price IS NOT NULL
    GROUP BY product_id, week
)
SELECT w.* EXCLUDE (promoted), CAST(count(o.week) AS INTEGER) AS baseline_weeks, w.units / avg(o.units) AS unit_lift,
       if(avg(o.paid) > 0, w.paid / avg(o.paid), NULL) AS sales_lift
FROM weeks w
LEFT JOIN weeks o ON o.product_id = w.product_id AND NOT o.promoted AND w.week - o.week BETWEEN 7 AND 56
WHERE w.promoted
GROUP BY w.product_id, w.week, w.units, w.paid, w.list_value
