WITH numbered AS (
    SELECT *, sum(is_event::INT) OVER (PARTITION BY order_id ORDER BY created_time) AS stretch
    FROM versions
)
SELECT order_id, min(created_time) AS start_at, last(end_at ORDER BY created_time) AS end_at,
    max(created_time) AS last_created_time, count(*) AS version_count,
    customer_id, item_name, quantity, unit_price, order_date
FROM numbered
GROUP BY order_id, stretch, customer_id, item_name, quantity, unit_price, order_date
