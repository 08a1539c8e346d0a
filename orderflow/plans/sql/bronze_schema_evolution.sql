SELECT field_name, min(run_no) AS added_in_run, count(*) AS filled_rows,
    (SELECT count(record) FROM json_lines) - count(*) AS null_rows
FROM json_members
WHERE kind <> 'NULL' AND field_name NOT IN (
    'order_id', 'customer_id', 'item_name', 'quantity', 'unit_price', 'order_date', 'created_time'
)
GROUP BY field_name
