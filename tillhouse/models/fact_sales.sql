SELECT transaction_id, transaction_date, customer_id, product_id, store_id, quantity, unit_price, gross_sales,
       customer_name, product_name, store_name, store_city, store_region
FROM $fact_with_attributes
