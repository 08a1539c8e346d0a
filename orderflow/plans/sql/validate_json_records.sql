SELECT file_path, line_no, order_id, rejection_reason
FROM json_verdicts
