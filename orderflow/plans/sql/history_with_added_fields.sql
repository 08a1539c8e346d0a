WITH added AS (
    SELECT file_path, line_no, list(field_name ORDER BY field_name) AS added_fields
    FROM json_members
    WHERE kind <> 'NULL' AND field_name NOT IN (
        'order_id', 'customer_id', 'item_name', 'quantity', 'unit_price', 'order_date',
        'created_time'
    )
    GROUP BY file_path, line_no
)
SELECT order_id, created_time AS start_at,
    lead(created_time) OVER (PARTITION BY order_id ORDER BY created_time) AS end_at,
    coalesce(added_fields, []) AS added_fields,
    record ->> 'coupon_code' AS coupon_code, record ->> 'loyalty_tier' AS loyalty_tier
FROM json_versions LEFT JOIN added USING (file_path, line_no)
