SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time,
    _ingest_ts AS event_ts
FROM change_events
