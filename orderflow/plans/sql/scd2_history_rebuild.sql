SELECT order_id, created_time AS start_at, end_at, version_no, end_at IS NULL AS is_current,
    customer_id, item_name, quantity, unit_price, order_date, _ingest_ts
FROM versions
