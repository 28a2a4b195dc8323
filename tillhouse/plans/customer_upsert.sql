WITH incoming AS (SELECT * EXCLUDE (refused) FROM $typed_customers_file WHERE NOT refused AND customer_id IS NOT NULL)
SELECT *, if(customer_id IN (SELECT customer_id FROM customers_raw), 'updated', 'inserted') AS action FROM incoming
UNION ALL
SELECT *, 'kept' FROM customers_raw ANTI JOIN incoming USING (customer_id)
