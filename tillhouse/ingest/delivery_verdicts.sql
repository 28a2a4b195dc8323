SELECT file_id, dataset,
       (SELECT count(*) FROM delivery_records r WHERE r.file_id = h.file_id AND record_text <> '') AS record_count,
       if(h.verdict = 'ok', coalesce(bad, 0), NULL) AS bad_records, first_bad_record,
       coalesce(first_reason, h.verdict) AS verdict, coalesce(first_reason, h.verdict) = 'ok' AS accepted
FROM $delivery_headers h
LEFT JOIN (
    SELECT file_id, count(*) AS bad, min(record_no) AS first_bad_record, arg_min(reason, record_no) AS first_reason
    FROM $delivery_bad_records GROUP BY ALL
) USING (file_id)
