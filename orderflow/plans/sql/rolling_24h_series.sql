WITH arrivals AS (
    SELECT _ingest_ts, true AS is_event FROM change_events
    UNION ALL SELECT _ingest_ts, false FROM rejected
)
SELECT as_of, count(*) FILTER (is_event) AS order_count,
    count(*) FILTER (NOT is_event) AS rejection_count,
    rejection_count / greatest(count(is_event), 1) AS rejection_rate
FROM generate_series(TIMESTAMP '2025-03-01 01:00', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR) t(as_of)
LEFT JOIN arrivals ON _ingest_ts >= as_of - INTERVAL 24 HOUR AND _ingest_ts < as_of
GROUP BY as_of
