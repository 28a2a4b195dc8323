WITH lines AS $priced_lines,
listed(dimension, id) AS (
    SELECT 'customer', customer_id FROM customers_raw
    UNION ALL SELECT 'product', product_id FROM products_raw
    UNION ALL SELECT 'store', store_id FROM stores_raw
), sold(dimension, id, gross) AS (
    SELECT 'customer', customer_id, gross FROM lines
    UNION ALL SELECT 'product', product_id, gross FROM lines
    UNION ALL SELECT 'store', store_id, gross FROM lines
)
SELECT dimension, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN dimension_rows = 0 THEN 'unknown' ELSE 'repeated' END AS problem,
       dimension_rows, count(*) AS sale_line_count, CAST(sum(gross) AS DECIMAL(28, 2)) AS gross_sales
FROM (
    SELECT *, (SELECT count(*) FROM listed l WHERE l.dimension = s.dimension AND l.id = s.id) AS dimension_rows
    FROM sold s
)
WHERE dimension_rows <> 1
GROUP BY dimension, id, dimension_rows
