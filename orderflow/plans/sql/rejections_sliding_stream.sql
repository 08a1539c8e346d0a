SELECT date_trunc('hour', _ingest_ts) - to_hours(back) AS window_start, rejection_reason,
    count(*) AS rejection_count
FROM (SELECT *, unnest(range(24)) AS back FROM rejected)
GROUP BY ALL
