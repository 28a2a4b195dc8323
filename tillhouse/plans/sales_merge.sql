WITH incoming AS (SELECT * EXCLUDE (refused) FROM $typed_sales_file WHERE NOT refused AND transaction_id IS NOT NULL)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM sales_transaction_raw), 'replaced', 'inserted') AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM sales_transaction_raw ANTI JOIN incoming USING (transaction_id)
