SELECT *, TIMESTAMP '2025-04-01' AS computed_at
FROM totals
