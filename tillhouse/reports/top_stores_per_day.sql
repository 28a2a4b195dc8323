WITH ranking AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY date) AS day_sales FROM $daily_store_sales WHERE date IS NOT NULL
)
SELECT t.date, t.store_id, t.store_name, t.store_city, t.total_sales, t.sales_rank_in_day,
       if(t.day_sales > 0, CAST(t.total_sales AS DOUBLE) / t.day_sales, NULL) AS share_of_day,
       y.sales_rank_in_day AS previous_rank
FROM ranking t
LEFT JOIN ranking y ON y.date = t.date - 1 AND y.store_id IS NOT DISTINCT FROM t.store_id
    AND y.store_name IS NOT DISTINCT FROM t.store_name AND y.store_city IS NOT DISTINCT FROM t.store_city
WHERE t.sales_rank_in_day <= 3
