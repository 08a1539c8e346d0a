SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time, amount,
    version_no AS version_count,
    min(created_time) OVER (PARTITION BY order_id) AS first_created_time
FROM versions
QUALIFY end_at IS NULL
