WITH runs(n) AS (VALUES (1), (2), (3)),
books AS (
    SELECT n AS stored_by, arg_max(quantity * unit_price, created_time) AS amount
    FROM json_versions JOIN runs ON run_no <= n
    WHERE created_time <= '2025-03-10T00:00:00Z'
    GROUP BY n, order_id
)
SELECT n AS run_no, 'COMPLETED' AS state,
    (SELECT count(*) FROM json_verdicts WHERE run_no = n) AS landed_records,
    (SELECT count(rejection_reason) FROM json_verdicts WHERE run_no <= n) AS rejected_records,
    (SELECT count(*) FROM json_lines WHERE run_no <= n AND record IS NULL) AS malformed_records,
    (SELECT count(*) FROM books WHERE stored_by = n) AS book_orders,
    (SELECT coalesce(sum(amount), 0) FROM books WHERE stored_by = n) AS book_amount
FROM runs
