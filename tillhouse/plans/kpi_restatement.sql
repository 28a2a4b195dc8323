WITH merged AS $sales_merge,
touched AS (
    SELECT transaction_date FROM merged WHERE action <> 'kept'
    UNION
    SELECT transaction_date FROM sales_transaction_raw
    WHERE transaction_id IN (SELECT transaction_id FROM merged WHERE action = 'replaced')
)
SELECT *, EXISTS (FROM touched WHERE transaction_date IS NOT DISTINCT FROM date) AS restated
FROM (WITH sales_transaction_raw AS (FROM merged) FROM $daily_sales_kpi)
