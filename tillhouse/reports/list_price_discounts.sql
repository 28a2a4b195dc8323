SELECT product_id, month, count(list_price) AS priced_lines, count(*) - count(list_price) AS unpriced_lines,
       CAST(sum(quantity * list_price) AS DECIMAL(28, 2)) AS list_value,
       CAST(sum(amount) FILTER (list_price IS NOT NULL) AS DECIMAL(28, 2)) AS paid,
       CAST(list_value - paid AS DECIMAL(28, 2)) AS discount,
       if(list_value > 0, CAST(discount AS DOUBLE) / list_value, NULL) AS discount_rate
FROM $list_priced_lines
GROUP BY product_id, month
