WITH landed AS (
    SELECT _ingest_ts::DATE AS day, count(*) AS landed_rows,
        count(rejection_reason) AS rejected_rows
    FROM validated
    GROUP BY ALL
)
SELECT day, landed_rows, rejected_rows,
    landed_rows - rejected_rows - count(version_no) AS repeated_rows,
    count(*) FILTER (NOT is_event) AS resent_versions,
    count(*) FILTER (version_no = 1) AS new_orders,
    count(*) FILTER (is_event AND version_no > 1) AS amendments
FROM landed LEFT JOIN versions ON _ingest_ts::DATE = day
GROUP BY day, landed_rows, rejected_rows
