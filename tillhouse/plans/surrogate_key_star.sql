WITH merged AS $sales_merge,
seen(dimension, id, load, listed) AS (
    SELECT 'customer', customer_id, 1, true FROM customers_raw
    UNION ALL SELECT 'product', product_id, 1, true FROM products_raw
    UNION ALL SELECT 'store', store_id, 1, true FROM stores_raw
    UNION ALL SELECT 'customer', customer_id, 2, true FROM $refreshed_customers
    UNION ALL SELECT 'product', $cell_text(product_id), 2, true FROM products_file
    UNION ALL SELECT 'store', $cell_text(store_id), 2, true FROM stores_file
    UNION ALL
    SELECT unnest(['customer', 'product', 'store']), unnest([customer_id, product_id, store_id]), load, false
    FROM (
        SELECT customer_id, product_id, store_id, 1 AS load FROM sales_transaction_raw
        UNION ALL SELECT customer_id, product_id, store_id, 2 FROM merged
        UNION ALL SELECT NULL, NULL, NULL, 1
    )
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(load), id NULLS FIRST) - 1 AS member_key,
       id, min(load) AS first_load,
       CASE WHEN id IS NULL THEN 'no_id' WHEN bool_or(listed AND load = 2) THEN 'listed'
            WHEN bool_or(listed) THEN 'retired' ELSE 'inferred' END AS status,
       count(*) FILTER (load = 2 AND NOT listed) AS line_count
FROM seen
GROUP BY dimension, id
