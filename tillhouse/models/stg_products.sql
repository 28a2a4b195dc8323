SELECT product_id, product_name, trim(category, ' ') AS product_category,
       trim(sub_category, ' ') AS product_sub_category, price AS product_price
FROM products_raw
