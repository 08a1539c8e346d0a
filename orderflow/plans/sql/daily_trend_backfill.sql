WITH earlier_events AS (
    SELECT * FROM versions
    WHERE _ingest_ts < TIMESTAMP '2025-03-21'
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY order_id ORDER BY created_time)
)
SELECT order_date::DATE AS day, count(*) FILTER (is_old) AS old_count,
    count(*) FILTER (NOT is_old) AS new_count
FROM (
    SELECT order_date, true AS is_old FROM earlier_events
    UNION ALL SELECT order_date, false FROM change_events
)
GROUP BY day
HAVING old_count <> new_count
