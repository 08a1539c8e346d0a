WITH user_versions AS (
    SELECT * FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts
        ORDER BY event_id, event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST
    ) = 1
)
SELECT user_id, ts AS start_at, lead(ts) OVER sequence AS end_at,
    lead(ts) OVER sequence IS NULL AS is_current,
    row_number() OVER sequence = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER sequence
        AS is_change,
    event_id, event_type, value, props
FROM user_versions
WINDOW sequence AS (PARTITION BY user_id ORDER BY ts)
