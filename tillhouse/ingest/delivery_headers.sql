WITH rules(dataset, required, allowed) AS (VALUES
    ('sales', ['transaction_id', 'transaction_date', 'customer_id', 'product_id', 'store_id', 'quantity'], NULL),
    ('stores', ['store_id', 'store_name', 'city', 'region'], NULL),
    ('customers', ['signup_date'], ['customer_id', 'customer_name', 'gender', 'city', 'signup_date']),
    ('products', ['price'], ['product_id', 'product_name', 'category', 'sub_category', 'price'])
), named AS (
    SELECT *, list_transform(
        coalesce(string_split(header_text, chr(9)), []),
        lambda name: if(allowed IS NULL, lower(regexp_replace(name, '\A[\s\pZ]+|[\s\pZ]+\z', '', 'g')), name)
    ) AS names
    FROM deliveries LEFT JOIN rules USING (dataset)
)
SELECT file_id, dataset, delivered_at, names,
       coalesce(array_to_string(list_filter(required, lambda name: name NOT IN names), ','), '') AS missing_columns,
       CASE WHEN dataset <> 'sales' THEN NULL
            WHEN 'total_price' IN names THEN 'total_price'
            WHEN 'unit_price' IN names THEN 'unit_price' END AS price_source,
       CASE WHEN required IS NULL THEN 'unknown_dataset'
            WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN dataset = 'sales' AND price_source IS NULL THEN 'no_price_column'
            WHEN allowed IS NOT NULL AND (NOT list_has_all(allowed, names) OR list_unique(names) < len(names))
                THEN 'unknown_columns'
            ELSE 'ok' END AS verdict
FROM named
