WITH copies AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS copy_no FROM product_snapshots GROUP BY 1
), states AS (
    SELECT DISTINCT ON (product_id, copy_no) product_id, copy_no, snapshot_date, price, category, sub_category
    FROM (
        SELECT * REPLACE (trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category)
        FROM product_snapshots WHERE product_id IS NOT NULL
    ) JOIN copies USING (snapshot_date)
    ORDER BY price DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST
), runs AS (
    SELECT product_id, category, sub_category, price, min(snapshot_date) AS valid_from, max(copy_no) + 1 AS copy_no
    FROM (
        SELECT *, copy_no - rank() OVER (PARTITION BY product_id, price, category, sub_category ORDER BY copy_no) AS run
        FROM states
    )
    GROUP BY product_id, category, sub_category, price, run
)
SELECT product_id, CAST(rank() OVER (PARTITION BY product_id ORDER BY valid_from) AS INTEGER) AS version,
       category, sub_category, price, valid_from, snapshot_date AS valid_to, snapshot_date IS NULL AS is_current
FROM runs LEFT JOIN copies USING (copy_no)
