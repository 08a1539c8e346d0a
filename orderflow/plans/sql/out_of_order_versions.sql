SELECT *, date_diff('microsecond', overtaken_at, _ingest_ts) / 1e6 AS late_seconds
FROM (
    SELECT order_id, created_time, _ingest_ts,
        min(_ingest_ts) OVER (
            PARTITION BY order_id ORDER BY created_time
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS overtaken_at
    FROM versions
)
WHERE overtaken_at < _ingest_ts
