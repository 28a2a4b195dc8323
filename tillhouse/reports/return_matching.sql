WITH returned AS (
    SELECT customer_id, product_id, transaction_date AS return_date, CAST(-sum(quantity) AS BIGINT) AS returned_qty
    FROM sales_transaction_raw
    WHERE quantity < 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), bought AS (
    SELECT customer_id, product_id, transaction_date AS purchase_date, CAST(sum(quantity) AS BIGINT) AS purchased_qty
    FROM sales_transaction_raw WHERE quantity > 0 GROUP BY ALL
)
SELECT r.*, purchase_date, purchased_qty, CAST(return_date - purchase_date AS INTEGER) AS days_to_return,
       CASE WHEN purchase_date IS NULL THEN 'no_purchase'
            WHEN returned_qty > purchased_qty THEN 'excess' ELSE 'matched' END AS status
FROM returned r
LEFT JOIN bought b ON b.customer_id = r.customer_id AND b.product_id = r.product_id AND purchase_date <= return_date
QUALIFY row_number() OVER (PARTITION BY r.customer_id, r.product_id, return_date ORDER BY purchase_date DESC) = 1
