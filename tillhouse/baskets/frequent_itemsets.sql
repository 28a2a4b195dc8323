WITH RECURSIVE members AS (SELECT *, count(DISTINCT basket) OVER () AS all_baskets FROM $basket_members),
held(basket, items, all_baskets) AS (
    SELECT basket, [item], all_baskets FROM members
    UNION ALL
    SELECT basket, list_append(items, item) AS grown, held.all_baskets
    FROM held JOIN members USING (basket)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, ceil(held.all_baskets / 2000))
)
SELECT array_to_string(items, ',') AS product_ids, CAST(len(items) AS INTEGER) AS set_size,
       count(*) AS basket_count, count(*) / all_baskets AS support
FROM held
WHERE len(items) > 1
GROUP BY items, all_baskets
