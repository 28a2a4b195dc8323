WITH lines AS (
    SELECT *, (
        SELECT [trim(category, ' '), trim(sub_category, ' ')] FROM product_snapshots s
        WHERE s.product_id = l.product_id AND snapshot_date <= transaction_date
        ORDER BY snapshot_date DESC, price DESC NULLS LAST, trim(category, ' ') DESC NULLS LAST,
                 trim(sub_category, ' ') DESC NULLS LAST
        LIMIT 1
    ) AS filed_under
    FROM $priced_lines l
    WHERE month IS NOT NULL AND gross IS NOT NULL
)
SELECT month, filed_under[1] AS category, filed_under[2] AS sub_category,
       CAST(sum(gross) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
       count(DISTINCT product_id) AS product_count
FROM lines
GROUP BY ALL
