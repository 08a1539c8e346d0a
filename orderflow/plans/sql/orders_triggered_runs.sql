WITH judged AS (
    SELECT run_no, fields IS DISTINCT FROM (
        SELECT arg_max(p.fields, p.created_time) FROM json_versions p
        WHERE p.order_id = v.order_id AND p.created_time < v.created_time AND p.run_no <= v.run_no
    ) AS is_event
    FROM json_versions v
)
SELECT n AS run_no,
    (SELECT count(*) FROM json_verdicts WHERE run_no <= n) AS bronze_rows,
    (SELECT count(rejection_reason) FROM json_verdicts WHERE run_no <= n) AS rejected_rows,
    (SELECT count(*) - count(rejection_reason) FROM json_verdicts WHERE run_no <= n) AS staged_rows,
    (SELECT count(*) FROM json_versions WHERE run_no <= n) AS history_rows,
    (SELECT count(DISTINCT order_id) FROM json_versions WHERE run_no <= n) AS active_rows,
    (SELECT count(*) FROM judged WHERE run_no <= n AND is_event) AS event_rows
FROM (VALUES (1), (2), (3)) runs(n)
