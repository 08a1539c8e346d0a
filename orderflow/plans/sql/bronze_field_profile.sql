WITH cells AS (
    SELECT _ingest_ts::DATE AS day, field_name, written,
        if(field_name IN ('quantity', 'unit_price'), NULL, written) AS text
    FROM (
        SELECT * REPLACE (quantity::VARCHAR AS quantity, unit_price::VARCHAR AS unit_price)
        FROM bronze_orders
    ) UNPIVOT INCLUDE NULLS (
        written FOR field_name
        IN (order_id, customer_id, item_name, quantity, unit_price, order_date, created_time)
    )
)
SELECT day, field_name, count(*) AS row_count, count(*) - count(written) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
    max(length(text))::INT AS max_length
FROM cells
GROUP BY ALL
