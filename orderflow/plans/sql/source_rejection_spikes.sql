WITH daily AS (
    SELECT folder, _ingest_ts::DATE AS day, count(*) AS row_count,
        count(rejection_reason) AS rejected_count
    FROM validated
    GROUP BY ALL
),
compared AS (
    SELECT *, rejected_count / row_count AS rejected_share,
        (SELECT sum(p.rejected_count) / sum(p.row_count) FROM daily p
         WHERE p.folder = d.folder AND p.day BETWEEN d.day - 7 AND d.day - 1) AS baseline_share
    FROM daily d
)
SELECT *, (rejected_count >= 5 AND rejected_share > 2 * baseline_share) IS TRUE AS is_spike
FROM compared
