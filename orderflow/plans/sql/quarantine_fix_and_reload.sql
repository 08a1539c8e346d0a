WITH filled AS (
    SELECT * EXCLUDE (customer_id, quantity),
        record -> if((record ->> 'customer_id') IS NULL, 'customerId', 'customer_id') AS customer,
        record -> if((record ->> 'quantity') IS NULL, 'Quantity', 'quantity') AS units
    FROM json_verdicts
    WHERE rejection_reason <> 'malformed_json'
),
corrected AS (
    SELECT *, if(json_type(customer) = 'VARCHAR', customer ->> '$', NULL) AS customer_id,
        if(json_type(units) <> 'DOUBLE' AND regexp_full_match(units ->> '$', '[0-9]+'),
           try_cast(units ->> '$' AS BIGINT), NULL) AS quantity,
        try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ') AS ordered_at,
        try_strptime(created_time, '%Y-%m-%dT%H:%M:%SZ') AS created_at
    FROM filled
)
SELECT file_path, line_no, order_id, customer_id, item_name, quantity, unit_price,
    ordered_at AS order_date, created_time
FROM corrected c
WHERE order_id <> '' AND customer_id <> '' AND item_name <> '' AND quantity > 0 AND unit_price > 0
    AND strftime(ordered_at, '%Y-%m-%dT%H:%M:%SZ') = c.order_date AND ordered_at <= landed_at
    AND strftime(created_at, '%Y-%m-%dT%H:%M:%SZ') = created_time
