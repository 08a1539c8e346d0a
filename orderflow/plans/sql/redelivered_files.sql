SELECT file_path, first_value(file_path) OVER copies AS original_path,
    (row_number() OVER copies - 1)::INT AS copy_no,
    date_diff('microsecond', first_value(landed_at) OVER copies, landed_at) / 1e6 AS delay_seconds
FROM inbound_files
WHERE content <> ''
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_path)
QUALIFY copy_no > 0
