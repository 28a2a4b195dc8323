SELECT file_id, record_no, dataset,
       CASE WHEN NOT regexp_full_match(record_text || chr(9), '(("([^"]|"")*"|[^"\t][^\t]*|)\t)*')
                THEN 'broken_quoting'
            WHEN len(cells) > len(names) THEN 'too_many_fields'
            WHEN dataset IN ('sales', 'customers') AND $cell_text(written_date) IS NOT NULL
                 AND $cell_date(written_date) IS NULL THEN 'bad_date'
            WHEN dataset = 'sales' AND (units <> floor(units) OR units NOT BETWEEN -2147483648 AND 2147483647)
                THEN 'bad_quantity' END AS reason,
       record_text
FROM (SELECT *, $cell_number(written_quantity) AS units FROM $delivery_cells)
WHERE reason IS NOT NULL
