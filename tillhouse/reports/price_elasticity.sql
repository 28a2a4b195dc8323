WITH lines AS (
    SELECT product_id, quantity, amount, CAST(amount AS DOUBLE) / quantity AS price
    FROM $priced_lines WHERE product_id IS NOT NULL AND quantity > 0 AND amount > 0
), prices AS (SELECT DISTINCT product_id, quantity, CAST(amount AS DECIMAL(24, 2)) AS amount FROM lines)
SELECT product_id, count(*) AS line_count, min(price) AS min_unit_price, max(price) AS max_unit_price,
       if(count(DISTINCT quantity) = 1, 0, regr_slope(ln(quantity), ln(price))) AS elasticity,
       avg(ln(quantity)) - elasticity * avg(ln(price)) AS intercept
FROM lines
WHERE product_id IN (
    SELECT product_id FROM prices high JOIN prices low USING (product_id)
    WHERE high.amount * low.quantity >= 1.05 * low.amount * high.quantity
)
GROUP BY product_id
HAVING count(*) >= 30
