SELECT lookup_id, l.order_id, lookup_time, start_at, end_at,
    customer_id, item_name, quantity, unit_price, order_date
FROM order_lookups l
LEFT JOIN order_history h
    ON h.order_id = l.order_id AND start_at <= lookup_time
    AND (end_at IS NULL OR lookup_time < end_at)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY start_at DESC) = 1
