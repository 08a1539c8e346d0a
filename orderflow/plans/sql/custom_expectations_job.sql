WITH outcomes AS (
    SELECT run_no, rejection_reason,
        unnest(['usual_quantity', 'customer_id_form', 'submitted_after_order']) AS expectation,
        unnest([
            quantity <= 100, regexp_full_match(customer_id, 'CUST-[0-9]+'),
            created_time >= order_date
        ]) IS NOT FALSE AS passed
    FROM validated
),
every_pair AS (
    SELECT run_no,
        unnest(['usual_quantity', 'customer_id_form', 'submitted_after_order']) AS expectation
    FROM (VALUES (1), (2), (3)) runs(run_no)
)
SELECT run_no, expectation, count(*) FILTER (passed) AS passed_records,
    count(*) FILTER (NOT passed) AS failed_records,
    count(*) FILTER (NOT passed AND rejection_reason IS NULL) AS staged_failures
FROM every_pair LEFT JOIN outcomes USING (run_no, expectation)
GROUP BY run_no, expectation
