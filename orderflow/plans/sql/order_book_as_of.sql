SELECT order_id, start_at, end_at, customer_id, item_name, quantity, unit_price, order_date
FROM order_history
WHERE start_at <= '2025-02-15T00:00:00Z' AND (end_at <= '2025-02-15T00:00:00Z') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY start_at DESC) = 1
