SELECT customer_id, $cell_text(customer_name) AS customer_name, $cell_text(gender) AS gender,
       $cell_text(city) AS city, $cell_date(written_date) AS signup_date, file_id
FROM $delivery_cells
WHERE dataset = 'customers' AND $cell_text(customer_id) IS NOT NULL
  AND file_id IN (SELECT file_id FROM $delivery_verdicts WHERE accepted)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC, file_id DESC, record_no DESC) = 1
