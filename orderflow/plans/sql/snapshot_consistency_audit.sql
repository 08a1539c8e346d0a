WITH figures AS (
    SELECT snapshot_id, deployment, published_at,
        coalesce(doc ->> '$.summary.order_count_cumulative', '0')::BIGINT AS order_count,
        coalesce(list_sum((doc ->> '$.daily_volume_all_time[*].count')::BIGINT[]), 0) AS trended,
        coalesce(doc ->> '$.scd2.active_rows', '0')::BIGINT
            + coalesce(doc ->> '$.scd2.superseded_rows', '0')::BIGINT AS version_count
    FROM readable_snapshots
)
SELECT *, least(untrended_events, silent_versions, order_count_change) < 0 AS is_suspect
FROM (
    SELECT snapshot_id, deployment, order_count,
        (order_count - trended)::BIGINT AS untrended_events,
        version_count - order_count AS silent_versions,
        order_count - lag(order_count)
            OVER (PARTITION BY deployment ORDER BY published_at, snapshot_id) AS order_count_change
    FROM figures
)
