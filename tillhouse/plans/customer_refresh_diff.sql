WITH refreshed AS $refreshed_customers,
sides AS (
    SELECT false AS is_new, * FROM $dim_customer
    UNION ALL SELECT true, * FROM (WITH customers_raw AS (FROM refreshed) FROM $dim_customer)
), summaries AS (
    SELECT is_new, customer_id, count(*) AS row_count,
           list_sort(list((customer_name, customer_gender, customer_city, customer_signup_date))) AS all_rows,
           list_sort(list(DISTINCT customer_name)) AS names, list_sort(list(DISTINCT customer_gender)) AS genders,
           list_sort(list(DISTINCT customer_city)) AS cities, list_sort(list(DISTINCT customer_signup_date)) AS dates
    FROM sides WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN o.row_count IS NULL THEN 'added' WHEN n.row_count IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       coalesce(o.row_count, 0) AS old_rows, coalesce(n.row_count, 0) AS new_rows,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           if(o.names <> n.names, 'customer_name', NULL), if(o.genders <> n.genders, 'customer_gender', NULL),
           if(o.cities <> n.cities, 'customer_city', NULL), if(o.dates <> n.dates, 'customer_signup_date', NULL)
       ) END AS changed_columns
FROM (FROM summaries WHERE NOT is_new) o FULL JOIN (FROM summaries WHERE is_new) n USING (customer_id)
WHERE o.all_rows IS DISTINCT FROM n.all_rows
