WITH cells AS (
    SELECT 'customers_file' AS table_name, *
    FROM customers_file UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products_file', * FROM products_file UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stores_file', * FROM stores_file UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_file', * FROM sales_file UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT table_name, column_name, $cell_text(cell) AS text,
           count(*) OVER (PARTITION BY table_name, column_name, cell) AS times
    FROM cells
)
SELECT table_name, column_name, count(times) AS row_count, count(times) - count(text) AS null_count,
       count(text) FILTER (
           (column_name IN ('signup_date', 'transaction_date') AND $cell_date(text) IS NULL)
           OR (column_name IN ('price', 'quantity', 'unit_price', 'total_price') AND $cell_number(text) IS NULL)
       ) AS unreadable_count,
       count(DISTINCT text) AS distinct_count, count(DISTINCT text) FILTER (times > 1) AS repeated_values,
       CAST(max(length(text)) AS INTEGER) AS max_length
FROM information_schema.columns LEFT JOIN texts USING (table_name, column_name)
WHERE table_name IN ('customers_file', 'products_file', 'stores_file', 'sales_file')
GROUP BY table_name, column_name
