SELECT order_id, created_time AS start_at, lag(created_time) OVER as_stored AS prior_start_at,
    customer_id, item_name, quantity, unit_price, order_date
FROM versions JOIN (VALUES (1), (2), (3)) runs(stored_by) ON run_no <= stored_by
WINDOW as_stored AS (PARTITION BY stored_by, order_id ORDER BY created_time)
QUALIFY run_no = stored_by AND fields IS DISTINCT FROM lag(fields) OVER as_stored
