WITH books AS (
    SELECT *, quantity * unit_price AS amount,
        (customer_id, item_name, quantity, unit_price, order_date) AS fields
    FROM order_history
    JOIN (VALUES ('old', '2025-02-01T00:00:00Z'), ('new', '2025-02-15T00:00:00Z')) t(side, instant)
        ON start_at <= instant AND (end_at IS NULL OR instant < end_at)
    QUALIFY row_number() OVER (PARTITION BY side, order_id ORDER BY start_at DESC) = 1
)
SELECT order_id,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.start_at AS old_start_at, n.start_at AS new_start_at,
    o.amount AS old_amount, n.amount AS new_amount
FROM (FROM books WHERE side = 'old') o FULL JOIN (FROM books WHERE side = 'new') n USING (order_id)
WHERE o.fields IS DISTINCT FROM n.fields
