WITH arrivals AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, landed_at, strlen(content) AS size
    FROM inbound_files
),
gaps AS (
    SELECT *, landed_at - INTERVAL 65 SECOND
        > lag(landed_at) OVER (PARTITION BY folder ORDER BY landed_at) AS follows_gap
    FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY folder ORDER BY landed_at) AS burst
    FROM gaps
)
SELECT folder, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    count(*) AS file_count, sum(size)::BIGINT AS total_bytes
FROM numbered
GROUP BY folder, burst
