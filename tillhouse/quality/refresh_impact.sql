WITH faults(table_name, fault) AS (
    SELECT 'customers_raw', 'bad_date' FROM customers_file
    WHERE $cell_text(signup_date) IS NOT NULL AND $cell_date(signup_date) IS NULL
    UNION ALL
    SELECT 'sales_transaction_raw', 'bad_date' FROM sales_file
    WHERE $cell_text(transaction_date) IS NOT NULL AND $cell_date(transaction_date) IS NULL
    UNION ALL
    SELECT 'sales_transaction_raw', 'bad_quantity' FROM sales_file
    WHERE $cell_number(quantity) IS DISTINCT FROM TRY_CAST($cell_number(quantity) AS INTEGER)
), ids(table_name, stored, file) AS (
    VALUES ('customers_raw', array(SELECT customer_id FROM customers_raw),
            array(SELECT $cell_text(customer_id) FROM customers_file)),
           ('products_raw', array(SELECT product_id FROM products_raw),
            array(SELECT $cell_text(product_id) FROM products_file)),
           ('stores_raw', array(SELECT store_id FROM stores_raw),
            array(SELECT $cell_text(store_id) FROM stores_file)),
           ('sales_transaction_raw', array(SELECT transaction_id FROM sales_transaction_raw),
            array(SELECT $cell_text(transaction_id) FROM sales_file))
), loads AS (
    SELECT *, if(fault IS NULL, file, stored) AS loaded
    FROM ids LEFT JOIN (SELECT table_name, min(fault) AS fault FROM faults GROUP BY table_name) USING (table_name)
)
SELECT table_name, coalesce(fault, 'ok') AS verdict, len(stored) AS stored_rows, len(file) AS file_rows,
       CAST(list_unique(stored) + list_unique(loaded) - list_unique(stored || loaded) AS BIGINT) AS kept_ids,
       CAST(list_unique(stored) - kept_ids AS BIGINT) AS lost_ids,
       CAST(list_unique(loaded) - kept_ids AS BIGINT) AS new_ids
FROM loads
