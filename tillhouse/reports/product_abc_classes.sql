WITH ranked AS (
    SELECT product_id, CAST(sum(gross) AS DECIMAL(28, 2)) AS total_sales, row_number() OVER best_first AS sales_rank,
           sum(sum(gross)) OVER best_first AS so_far, sum(sum(gross)) OVER () AS everything
    FROM $priced_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(gross) > 0
    WINDOW best_first AS (ORDER BY sum(gross) DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, CAST(so_far AS DOUBLE) / everything AS cumulative_share,
       CASE WHEN so_far - total_sales < 0.80 * everything THEN 'A'
            WHEN so_far - total_sales < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
