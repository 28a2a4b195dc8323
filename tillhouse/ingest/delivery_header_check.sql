SELECT file_id, dataset, verdict, missing_columns, price_source FROM $delivery_headers
