WITH followed AS (
    SELECT r.*, s._ingest_ts AS recovered_at,
        r.order_id NOT IN (SELECT order_id FROM staged) AS is_lost
    FROM rejected r
    ASOF LEFT JOIN staged s ON r.order_id = s.order_id AND r._ingest_ts < s._ingest_ts
    WHERE r.order_id <> ''
)
SELECT rejection_reason, count(*) AS rejected_rows, count(recovered_at) AS recovered_rows,
    avg(date_diff('microsecond', _ingest_ts, recovered_at) / 1e6) AS avg_wait_seconds,
    count(DISTINCT order_id) FILTER (is_lost) AS lost_orders
FROM followed
GROUP BY rejection_reason
