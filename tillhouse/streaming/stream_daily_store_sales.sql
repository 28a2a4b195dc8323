SELECT * FROM $daily_store_sales
