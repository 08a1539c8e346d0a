SELECT * FROM (
    SELECT order_id, customer_id, item_name, quantity, unit_price, order_date,
        start_at AS created_time, false AS is_updated
    FROM order_history
    UNION ALL
    SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time, true
    FROM versions
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_time DESC, is_updated) = 1
