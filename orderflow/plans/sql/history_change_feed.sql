WITH updated AS (SELECT * FROM merged WHERE NOT is_new AND end_at IS DISTINCT FROM old_end_at)
SELECT order_id, start_at, change_type, end_at,
    customer_id, item_name, quantity, unit_price, order_date
FROM (
    SELECT *, 'insert' AS change_type FROM merged WHERE is_new
    UNION ALL SELECT * REPLACE (old_end_at AS end_at), 'update_preimage' FROM updated
    UNION ALL SELECT *, 'update_postimage' FROM updated
)
