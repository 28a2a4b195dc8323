WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets, count(DISTINCT basket) OVER () AS all_baskets
    FROM $basket_members
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets_both, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.all_baskets AS support, count(*) / a.baskets AS confidence_a_to_b,
       count(*) / b.baskets AS confidence_b_to_a, count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 5
