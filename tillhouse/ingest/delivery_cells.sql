-- The non-empty records of files with a good header, with the cell under each header name that matters.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(record_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS cells
    FROM delivery_records JOIN $delivery_headers USING (file_id)
    WHERE verdict = 'ok' AND record_text <> ''
)
SELECT *,
       cells[list_position(names, if(dataset = 'sales', 'transaction_date', 'signup_date'))] AS written_date,
       cells[list_position(names, 'transaction_id')] AS transaction_id,
       cells[list_position(names, 'customer_id')] AS customer_id,
       cells[list_position(names, 'product_id')] AS product_id,
       cells[list_position(names, 'store_id')] AS store_id,
       cells[list_position(names, 'quantity')] AS written_quantity,
       cells[list_position(names, price_source)] AS written_price,
       cells[list_position(names, 'customer_name')] AS customer_name,
       cells[list_position(names, 'gender')] AS gender,
       cells[list_position(names, 'city')] AS city
FROM split
