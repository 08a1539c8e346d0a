SELECT order_id, created_time, if(is_event, 'missing', 'surplus') AS drift, amount
FROM versions JOIN (VALUES (1), (2), (3)) runs(stored_by) ON run_no <= stored_by
WINDOW as_stored AS (PARTITION BY stored_by, order_id ORDER BY created_time)
QUALIFY run_no = stored_by AND is_event <> (fields IS DISTINCT FROM lag(fields) OVER as_stored)
