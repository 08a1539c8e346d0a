SELECT f.file_path, any_value(strlen(f.content)) AS size_bytes,
    count(line_no) AS record_count,
    count(line_no) - count(rejection_reason) AS valid_count,
    count(rejection_reason) AS rejected_count,
    count(*) FILTER (rejection_reason = 'malformed_json') AS malformed_count,
    count(DISTINCT order_id) FILTER (rejection_reason IS NULL) AS order_count
FROM inbound_files f LEFT JOIN json_verdicts USING (file_path)
GROUP BY f.file_path
