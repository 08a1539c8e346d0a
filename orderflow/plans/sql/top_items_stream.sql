WITH standing AS (
    SELECT after_run, order_id, arg_max(item_name, created_time) AS item_name
    FROM versions JOIN (VALUES (1), (2), (3)) runs(after_run) ON run_no <= after_run
    GROUP BY ALL
)
SELECT after_run AS run_no,
    row_number() OVER (PARTITION BY after_run ORDER BY count(*) DESC, item_name)::INT AS item_rank,
    item_name, count(*) AS order_count
FROM standing
GROUP BY after_run, item_name
QUALIFY item_rank <= 5
