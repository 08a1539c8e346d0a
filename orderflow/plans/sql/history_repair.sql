SELECT order_id, start_at, lead(start_at) OVER (PARTITION BY order_id ORDER BY start_at) AS end_at,
    customer_id, item_name, quantity, unit_price, order_date, _source_file, _ingest_ts
FROM order_history
