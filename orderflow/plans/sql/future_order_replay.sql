WITH released AS (
    SELECT * FROM rejected
    WHERE rejection_reason = 'future_order_date' AND ordered_at <= TIMESTAMP '2025-04-01'
        AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, created_time
        ORDER BY _ingest_ts, customer_id, item_name, quantity, unit_price, ordered_at
    ) = 1
),
known AS (
    SELECT order_id, created_time FROM staged UNION SELECT order_id, created_time FROM released
)
SELECT order_id, created_time, customer_id, item_name, quantity, unit_price,
    ordered_at AS order_date,
    CASE WHEN EXISTS (FROM staged s
                      WHERE s.order_id = r.order_id AND s.created_time = r.created_time)
             THEN 'duplicate'
         WHEN EXISTS (FROM known k
                      WHERE k.order_id = r.order_id AND k.created_time > r.created_time)
             THEN 'superseded'
         ELSE 'current' END AS outcome
FROM released r
