WITH shown AS (
    SELECT deployment, generated_at, published_at,
        lead(published_at, 1, TIMESTAMP '2025-04-01')
            OVER (PARTITION BY deployment ORDER BY published_at, snapshot_id) AS replaced_at
    FROM readable_snapshots
    WHERE published_at < TIMESTAMP '2025-04-01'
),
spells AS (
    SELECT deployment, freshness, date_diff('microsecond',
        greatest(published_at, generated_at + to_minutes(from_age)),
        least(replaced_at, generated_at + to_minutes(until_age))) AS micros
    FROM shown
    JOIN (
        VALUES ('Live', NULL, 15), ('Stale', 15, 120), ('Unknown', 120, NULL),
            ('No data yet', NULL, NULL)
    ) badges(freshness, from_age, until_age) ON (freshness = 'No data yet') = (generated_at IS NULL)
)
SELECT deployment, freshness, sum(micros) / 1e6 AS seconds,
    sum(micros) / sum(sum(micros)) OVER (PARTITION BY deployment) AS share
FROM spells
WHERE micros > 0
GROUP BY deployment, freshness
