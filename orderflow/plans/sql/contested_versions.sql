SELECT order_id, created_time, count(*) AS record_count, count(DISTINCT fields) AS rival_count,
    first(amount ORDER BY _ingest_ts, fields) AS kept_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM staged
GROUP BY order_id, created_time
HAVING rival_count > 1
