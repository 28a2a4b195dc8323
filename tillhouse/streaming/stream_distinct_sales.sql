SELECT DISTINCT * FROM sales_transaction_raw
