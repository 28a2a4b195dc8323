SELECT * REPLACE (trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category) FROM products_raw
