WITH completed AS (
    SELECT deployment, run_id FROM logged
    WHERE event_type = 'run_progress' AND details.state IS NOT NULL
    GROUP BY deployment, run_id
    HAVING last(details.state ORDER BY logged_at, event_id) = 'COMPLETED'
),
outputs AS (
    SELECT deployment, run_id, dataset, sum(details.output_rows) AS written
    FROM logged JOIN completed USING (deployment, run_id)
    WHERE event_type = 'flow_progress'
    GROUP BY ALL
),
inputs AS (
    SELECT DISTINCT deployment, run_id, dataset, unnest(details.inputs) AS input FROM definitions
)
SELECT o.deployment, o.run_id, o.dataset, sum(fed.written)::BIGINT AS input_rows
FROM outputs o
JOIN inputs i USING (deployment, run_id, dataset)
JOIN outputs fed
    ON fed.deployment = o.deployment AND fed.run_id = o.run_id AND fed.dataset = i.input
WHERE o.written = 0
GROUP BY o.deployment, o.run_id, o.dataset
HAVING input_rows > 0
