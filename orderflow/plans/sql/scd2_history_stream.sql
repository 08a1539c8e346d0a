SELECT order_id, created_time AS start_at, end_at,
    customer_id, item_name, quantity, unit_price, order_date
FROM versions
