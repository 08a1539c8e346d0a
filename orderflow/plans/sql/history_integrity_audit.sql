SELECT *,
    CASE WHEN end_at IS NULL THEN 'never_closed'
         WHEN expected_end_at IS NULL THEN 'no_current_row'
         WHEN end_at < expected_end_at THEN 'gap'
         ELSE 'overlap' END AS fault
FROM (
    SELECT order_id, start_at, end_at,
        lead(start_at) OVER (PARTITION BY order_id ORDER BY start_at) AS expected_end_at
    FROM order_history
)
WHERE end_at IS DISTINCT FROM expected_end_at
