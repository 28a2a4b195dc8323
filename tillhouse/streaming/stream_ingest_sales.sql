SELECT file_id, verdict, count(record_no) AS rows_loaded, count(record_no) - count(total_price) AS unpriced_rows,
       CAST(sum(quantity) AS BIGINT) AS total_qty, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM $delivery_verdicts LEFT JOIN $ingest_sales_deliveries USING (file_id)
WHERE dataset = 'sales'
GROUP BY file_id, verdict
