SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(round(total_price, 2) AS DECIMAL(18, 2)) AS amount, if(quantity <> 0, amount, NULL) AS gross
FROM sales_transaction_raw
