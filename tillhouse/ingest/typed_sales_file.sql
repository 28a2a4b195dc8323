SELECT $cell_text(transaction_id) AS transaction_id, day AS transaction_date,
       $cell_text(customer_id) AS customer_id, $cell_text(product_id) AS product_id,
       $cell_text(store_id) AS store_id, TRY_CAST(units AS INTEGER) AS quantity, total AS total_price,
       bool_or((dated AND day IS NULL) OR units IS DISTINCT FROM TRY_CAST(units AS INTEGER)) OVER () AS refused
FROM (
    SELECT *, $cell_text(transaction_date) IS NOT NULL AS dated, $cell_date(transaction_date) AS day,
           $cell_number(quantity) AS units, $cell_number(total_price) AS total
    FROM sales_file
)
