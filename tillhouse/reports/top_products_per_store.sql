SELECT store_id, month,
       CAST(row_number() OVER (PARTITION BY store_id, month ORDER BY sum(gross) DESC, product_id) AS INTEGER)
           AS sales_rank,
       product_id, CAST(sum(gross) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty
FROM $priced_lines
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND month IS NOT NULL AND gross IS NOT NULL
GROUP BY store_id, month, product_id
QUALIFY sales_rank <= 5
