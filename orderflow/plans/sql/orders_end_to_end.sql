WITH facts AS (
    SELECT landed_at >= TIMESTAMP '2025-03-31' AS is_recent, quantity * unit_price AS amount,
        fields IS DISTINCT FROM lag(fields) OVER sequence AS is_event,
        lead(created_time) OVER sequence IS NULL AS is_current, false AS is_rejected
    FROM json_versions
    WINDOW sequence AS (PARTITION BY order_id ORDER BY created_time)
    UNION ALL
    SELECT landed_at >= TIMESTAMP '2025-03-31', NULL, NULL, NULL, true
    FROM json_verdicts
    WHERE rejection_reason IS NOT NULL
)
SELECT count(*) FILTER (is_event) AS order_count_cumulative,
    count(*) FILTER (is_event AND is_recent) AS order_count_rolling_24h,
    sum(amount) FILTER (is_event) AS total_amount_cumulative,
    avg(amount) FILTER (is_event) AS avg_order_value_cumulative,
    count(*) FILTER (is_rejected) AS rejection_count_cumulative,
    count(*) FILTER (is_rejected AND is_recent) AS rejection_count_rolling_24h,
    count(*) FILTER (is_current) AS active_silver_rows,
    count(*) FILTER (NOT is_current) AS superseded_silver_rows
FROM facts
