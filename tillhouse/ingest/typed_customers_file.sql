SELECT $cell_text(customer_id) AS customer_id, $cell_text(customer_name) AS customer_name,
       $cell_text(gender) AS gender, $cell_text(city) AS city, $cell_date(written_date) AS signup_date,
       bool_or($cell_text(written_date) IS NOT NULL AND $cell_date(written_date) IS NULL) OVER () AS refused
FROM (SELECT * RENAME (signup_date AS written_date) FROM customers_file)
