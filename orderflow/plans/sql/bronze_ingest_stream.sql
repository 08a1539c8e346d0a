SELECT file_path AS _source_file, line_no, order_id, customer_id, item_name, quantity, unit_price,
    order_date, created_time, record IS NULL AS is_malformed, landed_at AS _ingest_ts
FROM json_records
