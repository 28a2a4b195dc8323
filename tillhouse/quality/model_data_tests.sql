WITH fact AS $fact_sales,
dimensions(model, column_name) AS (
    VALUES ('dim_customer', 'customer_id'), ('dim_product', 'product_id'), ('dim_store', 'store_id')
), listed(key, id) AS (
    SELECT 'customer_id', customer_id FROM customers_raw
    UNION ALL SELECT 'product_id', product_id FROM products_raw
    UNION ALL SELECT 'store_id', store_id FROM stores_raw
), sold(key, id) AS (
    SELECT 'customer_id', customer_id FROM fact
    UNION ALL SELECT 'product_id', product_id FROM fact
    UNION ALL SELECT 'store_id', store_id FROM fact
), results(model, column_name, test, failures) AS (
    SELECT *, 'not_null', (SELECT count(*) FROM listed WHERE key = column_name AND id IS NULL) FROM dimensions
    UNION ALL
    SELECT *, 'unique', (
        SELECT count(id) FROM (SELECT key, id FROM listed GROUP BY ALL HAVING count(*) > 1) WHERE key = column_name
    ) FROM dimensions
    UNION ALL SELECT 'fact_sales', 'transaction_id', 'not_null', count(*) - count(transaction_id) FROM fact
    UNION ALL SELECT 'fact_sales', 'transaction_date', 'not_null', count(*) - count(transaction_date) FROM fact
    UNION ALL
    SELECT 'fact_sales', column_name, 'not_null', (SELECT count(*) FROM sold WHERE key = column_name AND id IS NULL)
    FROM dimensions
    UNION ALL
    SELECT 'fact_sales', column_name, 'relationships', (
        SELECT count(id) FROM sold ANTI JOIN listed USING (key, id) WHERE key = column_name
    ) FROM dimensions
)
SELECT *, failures = 0 AS passed FROM results
