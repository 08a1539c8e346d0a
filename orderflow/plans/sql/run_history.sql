SELECT deployment, run_id, min(logged_at) AS started_at, max(logged_at) AS last_logged_at,
    last(details.state ORDER BY logged_at, event_id)
        FILTER (event_type = 'run_progress' AND details.state IS NOT NULL) AS state,
    count(DISTINCT dataset) FILTER (event_type = 'flow_progress' AND details.state = 'COMPLETED')
        AS flows_completed,
    count(DISTINCT dataset) FILTER (event_type = 'flow_progress' AND details.state = 'FAILED')
        AS flows_failed,
    coalesce(sum(details.output_rows) FILTER (event_type = 'flow_progress'), 0)::BIGINT
        AS output_rows,
    first(message ORDER BY logged_at, event_id) FILTER (severity = 'ERROR') AS first_error
FROM logged
WHERE run_id IS NOT NULL
GROUP BY deployment, run_id
