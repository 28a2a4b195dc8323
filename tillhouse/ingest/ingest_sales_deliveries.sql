SELECT file_id, record_no, $cell_text(transaction_id) AS transaction_id,
       $cell_date(written_date) AS transaction_date, $cell_text(customer_id) AS customer_id,
       $cell_text(product_id) AS product_id, $cell_text(store_id) AS store_id,
       TRY_CAST($cell_number(written_quantity) AS INTEGER) AS quantity,
       CAST($cell_number(written_price) AS DOUBLE) * if(price_source = 'unit_price', quantity, 1) AS total_price
FROM $delivery_cells
WHERE dataset = 'sales' AND file_id IN (SELECT file_id FROM $delivery_verdicts WHERE accepted)
