SELECT expectation, count(*) FILTER (passed) AS passed_records,
    count(*) FILTER (NOT passed) AS failed_records, avg(passed::INT) AS pass_rate
FROM (
    VALUES ('valid_required_fields'), ('valid_quantity'), ('valid_amount'), ('valid_order_date')
) names(expectation)
LEFT JOIN expectation_results USING (expectation)
GROUP BY expectation
