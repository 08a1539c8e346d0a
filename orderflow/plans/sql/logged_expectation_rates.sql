SELECT dataset, entry.name AS expectation, logged_at::DATE AS day,
    sum(coalesce(entry.passed, 0))::BIGINT AS passed_records,
    sum(coalesce(entry.failed, 0))::BIGINT AS failed_records,
    passed_records / nullif(passed_records + failed_records, 0) AS pass_rate
FROM (
    SELECT *, unnest(details.expectations) AS entry FROM logged WHERE event_type = 'flow_progress'
)
WHERE dataset IS NOT NULL AND entry.name IS NOT NULL
GROUP BY dataset, expectation, day
