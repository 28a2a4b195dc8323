SELECT *, (
    SELECT CAST(round(price, 2) AS DECIMAL(24, 2)) FROM product_snapshots s
    WHERE s.product_id = l.product_id AND price IS NOT NULL AND snapshot_date <= transaction_date
    ORDER BY snapshot_date DESC, price DESC LIMIT 1
) AS list_price
FROM $priced_lines l
WHERE quantity > 0 AND product_id IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL
