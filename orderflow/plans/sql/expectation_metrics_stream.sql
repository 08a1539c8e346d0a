SELECT _ingest_ts::DATE AS day, expectation, count(*) FILTER (passed) AS passed_records,
    count(*) FILTER (NOT passed) AS failed_records
FROM expectation_results
GROUP BY ALL
