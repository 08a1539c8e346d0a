SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time,
    _source_file, _ingest_ts
FROM staged
