SELECT order_id, created_time, lag(created_time) OVER twins AS restored_created_time,
    version_no - lag(version_no) OVER twins - 1 AS versions_between, amount
FROM versions
WINDOW twins AS (
    PARTITION BY order_id, customer_id, item_name, quantity, unit_price, order_date
    ORDER BY created_time
)
QUALIFY is_event AND restored_created_time IS NOT NULL
