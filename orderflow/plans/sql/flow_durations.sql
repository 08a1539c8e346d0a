SELECT dataset, count(*) AS run_count, count(*) FILTER (state = 'FAILED') AS failed_runs,
    avg(seconds) FILTER (state = 'COMPLETED') AS avg_seconds,
    max(seconds) FILTER (state = 'COMPLETED') AS max_seconds
FROM (
    SELECT dataset, date_diff('microsecond', min(logged_at), max(logged_at)) / 1e6 AS seconds,
        last(details.state ORDER BY logged_at, event_id) FILTER (details.state IS NOT NULL) AS state
    FROM logged
    WHERE event_type = 'flow_progress' AND run_id IS NOT NULL AND dataset IS NOT NULL
    GROUP BY deployment, run_id, dataset
)
GROUP BY dataset
