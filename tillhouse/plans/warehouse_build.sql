SELECT layer, model, row_count, CAST(amount AS DECIMAL(28, 2)) AS amount_total
FROM (
    SELECT 'staging', 'stg_customers', count(*), NULL FROM $stg_customers
    UNION ALL SELECT 'staging', 'stg_products', count(*), NULL FROM $stg_products
    UNION ALL SELECT 'staging', 'stg_stores', count(*), NULL FROM $stg_stores
    UNION ALL SELECT 'staging', 'stg_sales_transaction', count(*), sum(total_price) FROM $stg_sales_transaction
    UNION ALL SELECT 'mart', 'dim_customer', count(*), NULL FROM $dim_customer
    UNION ALL SELECT 'mart', 'dim_product', count(*), NULL FROM $dim_product
    UNION ALL SELECT 'mart', 'dim_store', count(*), NULL FROM $dim_store
    UNION ALL SELECT 'mart', 'fact_sales', count(*), sum(gross_sales) FROM $fact_sales
    UNION ALL SELECT 'analytics', 'customer_features', count(*), sum(monetary) FROM $customer_features
    UNION ALL SELECT 'analytics', 'daily_sales_kpi', count(*), sum(total_sales) FROM $daily_sales_kpi
    UNION ALL SELECT 'analytics', 'daily_store_sales', count(*), sum(total_sales) FROM $daily_store_sales
) AS totals(layer, model, row_count, amount)
WHERE (SELECT bool_and(ready) FROM $raw_ready)
