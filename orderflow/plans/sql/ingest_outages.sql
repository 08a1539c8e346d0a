SELECT last_load_at, resumed_at,
    date_diff('microsecond', last_load_at, resumed_at) / 6e7 AS minutes, backlog_rows
FROM (
    SELECT lag(_ingest_ts) OVER (ORDER BY _ingest_ts) AS last_load_at, _ingest_ts AS resumed_at,
        count(*) AS backlog_rows
    FROM bronze_orders
    GROUP BY _ingest_ts
)
WHERE resumed_at >= last_load_at + INTERVAL 120 MINUTES
