WITH file AS $typed_customers_file
SELECT * EXCLUDE (refused) FROM file WHERE NOT refused
UNION ALL
SELECT * FROM customers_raw WHERE EXISTS (FROM file WHERE refused)
