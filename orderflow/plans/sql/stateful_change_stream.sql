WITH newest AS (
    SELECT order_id, run_no, max(created_time) AS created_time FROM versions GROUP BY ALL
),
fresh AS (
    SELECT * FROM versions v
    WHERE NOT EXISTS (
        FROM newest n
        WHERE n.order_id = v.order_id AND n.run_no < v.run_no AND n.created_time > v.created_time
    )
)
SELECT order_id, created_time, if(row_number() OVER sequence = 1, 'new', 'changed') AS change_kind,
    run_no, customer_id, item_name, quantity, unit_price, order_date
FROM fresh
WINDOW sequence AS (PARTITION BY order_id ORDER BY created_time)
QUALIFY fields IS DISTINCT FROM lag(fields) OVER sequence
