WITH latest AS (
    SELECT *, date_diff('second', generated_at, TIMESTAMP '2025-04-01') / 60 AS age_minutes
    FROM readable_snapshots
    WHERE published_at <= TIMESTAMP '2025-04-01'
    QUALIFY
        row_number() OVER (PARTITION BY deployment ORDER BY published_at DESC, snapshot_id DESC) = 1
)
SELECT deployment, snapshot_id, generated_at, age_minutes,
    CASE WHEN generated_at IS NULL THEN 'No data yet'
         WHEN age_minutes < 15 THEN 'Live'
         WHEN age_minutes < 120 THEN 'Stale'
         ELSE 'Unknown' END AS freshness
FROM (SELECT DISTINCT deployment FROM published_snapshots) LEFT JOIN latest USING (deployment)
