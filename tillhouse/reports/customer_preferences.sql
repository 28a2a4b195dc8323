WITH lines AS (SELECT * FROM sales_transaction_raw WHERE quantity > 0 AND customer_id IS NOT NULL),
home AS (
    SELECT DISTINCT ON (customer_id) customer_id, store_id AS home_store_id, count(*) AS home_lines
    FROM lines WHERE store_id IS NOT NULL GROUP BY ALL ORDER BY customer_id, home_lines DESC, home_store_id
), favourite AS (
    SELECT DISTINCT ON (customer_id) customer_id, product_id AS top_product_id,
           CAST(sum(quantity) AS BIGINT) AS top_product_qty
    FROM lines WHERE product_id IS NOT NULL GROUP BY ALL ORDER BY customer_id, top_product_qty DESC, top_product_id
)
SELECT customer_id, count(*) AS line_count, count(DISTINCT store_id) AS store_count,
       count(DISTINCT product_id) AS product_count, home_store_id, home_lines / count(*) AS home_store_share,
       top_product_id, top_product_qty
FROM lines LEFT JOIN home USING (customer_id) LEFT JOIN favourite USING (customer_id)
GROUP BY customer_id, home_store_id, home_lines, top_product_id, top_product_qty
