WITH contents AS (
    SELECT file_id, list((record_no, record_text) ORDER BY record_no) AS records
    FROM delivery_records WHERE record_text <> '' GROUP BY file_id
)
SELECT file_id, dataset, delivered_at, len(records) AS record_count,
       first(file_id) OVER copies AS original_file_id, first(delivered_at) OVER copies AS original_delivered_at
FROM deliveries JOIN contents USING (file_id)
WHERE file_id IN (SELECT file_id FROM $delivery_verdicts WHERE accepted)
WINDOW copies AS (PARTITION BY dataset, header_text, records ORDER BY delivered_at, file_id)
QUALIFY file_id <> original_file_id
