WITH lines AS (
    SELECT *, greatest(1, (SELECT count(*) FROM customers_raw c WHERE c.customer_id = l.customer_id))
            * greatest(1, (SELECT count(*) FROM products_raw p WHERE p.product_id = l.product_id))
            * greatest(1, (SELECT count(*) FROM stores_raw s WHERE s.store_id = l.store_id)) AS copies
    FROM $priced_lines l
)
SELECT date, count(*) AS raw_lines, CAST(sum(copies) AS BIGINT) AS fact_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS booked_total,
       CAST(coalesce(sum(amount) FILTER (coalesce(quantity, 0) = 0), 0) AS DECIMAL(28, 2)) AS dropped_total,
       CAST(coalesce(sum(gross * (copies - 1)), 0) AS DECIMAL(28, 2)) AS multiplied_total,
       CAST(coalesce(total_sales, 0) AS DECIMAL(28, 2)) AS reported_total
FROM lines JOIN $daily_sales_kpi ON date IS NOT DISTINCT FROM transaction_date
GROUP BY date, total_sales
