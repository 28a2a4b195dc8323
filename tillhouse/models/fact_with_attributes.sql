-- The fact's rows, with every attribute of the dimension rows that each was paired with.
SELECT *, CASE WHEN unit_price IS NOT NULL THEN total_price END AS gross_sales
FROM $stg_sales_transaction
LEFT JOIN $dim_customer USING (customer_id)
LEFT JOIN $dim_product USING (product_id)
LEFT JOIN $dim_store USING (store_id)
