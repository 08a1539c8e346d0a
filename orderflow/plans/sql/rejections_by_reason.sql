SELECT rejection_reason, count(*) AS rejection_count,
    count(*) / (SELECT count(*) FROM rejected) AS share,
    count(DISTINCT nullif(order_id, '')) AS order_count, count(DISTINCT _source_file) AS file_count,
    min(_ingest_ts) AS first_rejected_at, max(_ingest_ts) AS last_rejected_at
FROM rejected
GROUP BY rejection_reason
