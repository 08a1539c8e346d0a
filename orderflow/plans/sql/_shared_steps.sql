WITH
-- Landed orders with their two times read. A time must print back exactly as it was written.
timed AS (
    SELECT *,
        CASE WHEN strftime(try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                  = order_date AND order_date >= '0001'
             THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ') END AS ordered_at,
        CASE WHEN strftime(try_strptime(created_time, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                  = created_time AND created_time >= '0001'
             THEN try_strptime(created_time, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
        regexp_extract(_source_file, '(?s)^(.*)/', 1) AS folder,
        1 + (_ingest_ts >= TIMESTAMP '2025-03-11')::INT
          + (_ingest_ts >= TIMESTAMP '2025-03-21')::INT AS run_no
    FROM bronze_orders
),
validated AS (
    SELECT *,
        CASE
            WHEN (order_id <> '' AND customer_id <> '' AND item_name <> '' AND order_date <> ''
                  AND quantity IS NOT NULL AND unit_price IS NOT NULL) IS NOT TRUE
                THEN 'missing_required_field'
            WHEN quantity <= 0 THEN 'invalid_quantity'
            WHEN unit_price <= 0 OR NOT isfinite(unit_price) THEN 'invalid_amount'
            WHEN order_date > strftime(_ingest_ts, '%Y-%m-%dT%H:%M:%SZ') THEN 'future_order_date'
            WHEN ordered_at IS NULL THEN 'invalid_order_date'
            WHEN created_at IS NULL THEN 'missing_sequence'
        END AS rejection_reason
    FROM timed
),
checked AS (
    SELECT *,
        (order_id <> '' AND customer_id <> '' AND item_name <> '' AND quantity IS NOT NULL
         AND unit_price IS NOT NULL AND order_date IS NOT NULL) IS TRUE AS valid_required_fields,
        (quantity <= 0) IS NOT TRUE AS valid_quantity,
        (quantity * unit_price <= 0) IS NOT TRUE AS valid_amount,
        (ordered_at > _ingest_ts) IS NOT TRUE AS valid_order_date
    FROM validated
),
expectation_results AS (
    SELECT _ingest_ts, expectation, passed
    FROM checked UNPIVOT (
        passed FOR expectation
        IN (valid_required_fields, valid_quantity, valid_amount, valid_order_date)
    )
),
rejected AS (SELECT * FROM validated WHERE rejection_reason IS NOT NULL),
staged AS (
    SELECT * REPLACE (ordered_at AS order_date),
        quantity * unit_price AS amount,
        {'c': customer_id, 'i': item_name, 'q': quantity, 'p': unit_price, 'd': order_date}
            AS fields
    FROM validated
    WHERE rejection_reason IS NULL
),
winners AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY order_id, created_time ORDER BY _ingest_ts, fields) = 1
),
versions AS (
    SELECT *,
        row_number() OVER sequence AS version_no,
        lead(created_time) OVER sequence AS end_at,
        fields IS DISTINCT FROM lag(fields) OVER sequence AS is_event
    FROM winners
    WINDOW sequence AS (PARTITION BY order_id ORDER BY created_time)
),
change_events AS (SELECT * FROM versions WHERE is_event),
current_versions AS (SELECT * FROM versions WHERE end_at IS NULL),
-- Events with the newest order date of earlier runs and of earlier loads.
marked_events AS (
    SELECT *, max(order_date) OVER () AS final_mark,
        date_trunc('hour', order_date) AS hour, order_date::DATE AS day
    FROM change_events
    JOIN (
        SELECT run_no, max(max(order_date)) OVER (
            ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run_mark
        FROM change_events
        GROUP BY run_no
    ) USING (run_no)
    JOIN (
        SELECT _ingest_ts, max(max(order_date)) OVER (
            ORDER BY _ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS load_mark
        FROM change_events
        GROUP BY _ingest_ts
    ) USING (_ingest_ts)
),
totals AS (
    SELECT count(*) FILTER (is_event) AS order_count_cumulative,
        count(*) FILTER (is_event AND _ingest_ts >= '2025-03-31') AS order_count_rolling_24h,
        sum(amount) FILTER (is_event) AS total_amount_cumulative,
        avg(amount) FILTER (is_event) AS avg_order_value_cumulative,
        count(rejection_reason) AS rejection_count_cumulative,
        count(rejection_reason) FILTER (_ingest_ts >= '2025-03-31') AS rejection_count_rolling_24h,
        count(DISTINCT order_id) AS active_silver_rows,
        count(end_at) AS superseded_silver_rows
    FROM (FROM versions UNION ALL BY NAME SELECT _ingest_ts, rejection_reason FROM rejected)
),
-- The archived history with the landed versions merged in.
merged AS (
    SELECT *,
        CASE WHEN bool_or(is_new) OVER (PARTITION BY order_id)
             THEN lead(start_at) OVER (PARTITION BY order_id ORDER BY start_at)
             ELSE old_end_at END AS end_at
    FROM (
        SELECT order_id, start_at, end_at AS old_end_at, false AS is_new,
            customer_id, item_name, quantity, unit_price, order_date
        FROM order_history
        UNION ALL
        SELECT order_id, created_time, NULL, true,
            customer_id, item_name, quantity, unit_price, order_date
        FROM versions v
        WHERE NOT EXISTS (
            FROM order_history h WHERE h.order_id = v.order_id AND h.start_at = v.created_time
        )
    )
),
-- The non-blank lines of the inbound files; record is null unless the line is a JSON object.
json_lines AS (
    SELECT *,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record,
        1 + (landed_at >= TIMESTAMP '2025-03-11')::INT
          + (landed_at >= TIMESTAMP '2025-03-21')::INT AS run_no
    FROM (
        SELECT file_path, landed_at,
            unnest(string_split(content, chr(10))) AS line,
            generate_subscripts(string_split(content, chr(10)), 1)::INT AS line_no
        FROM inbound_files
    )
    WHERE regexp_matches(line, '[^ \t\r]')
),
json_members AS (
    SELECT *, json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind,
        record ->> ('/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS written
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM json_lines)
),
json_records AS (
    SELECT *,
        if(json_type(record, '$.order_id') = 'VARCHAR', record ->> 'order_id', NULL) AS order_id,
        if(json_type(record, '$.customer_id') = 'VARCHAR', record ->> 'customer_id', NULL)
            AS customer_id,
        if(json_type(record, '$.item_name') = 'VARCHAR', record ->> 'item_name', NULL) AS item_name,
        if(json_type(record, '$.quantity') IN ('BIGINT', 'UBIGINT'),
           try_cast(record ->> 'quantity' AS BIGINT), NULL) AS quantity,
        if(json_type(record, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(record ->> 'unit_price' AS DOUBLE), NULL) AS unit_price,
        if(json_type(record, '$.order_date') = 'VARCHAR', record ->> 'order_date', NULL)
            AS order_date,
        if(json_type(record, '$.created_time') = 'VARCHAR', record ->> 'created_time', NULL)
            AS created_time
    FROM json_lines
),
json_verdicts AS (
    SELECT *,
        {'c': customer_id, 'i': item_name, 'q': quantity, 'p': unit_price, 'd': order_date}
            AS fields,
        CASE
            WHEN record IS NULL THEN 'malformed_json'
            WHEN (order_id <> '' AND customer_id <> '' AND item_name <> '' AND order_date <> ''
                  AND (record ->> 'quantity') <> '' AND (record ->> 'unit_price') <> '') IS NOT TRUE
                THEN 'missing_required_field'
            WHEN (quantity > 0) IS NOT TRUE THEN 'invalid_quantity'
            WHEN (unit_price > 0) IS NOT TRUE THEN 'invalid_amount'
            WHEN order_date > strftime(landed_at, '%Y-%m-%dT%H:%M:%SZ') THEN 'future_order_date'
            WHEN strftime(try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                 IS DISTINCT FROM order_date THEN 'invalid_order_date'
            WHEN (strftime(try_strptime(created_time, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                  = created_time) IS NOT TRUE THEN 'missing_sequence'
        END AS rejection_reason
    FROM json_records
),
json_versions AS (
    SELECT * FROM json_verdicts
    WHERE rejection_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, created_time ORDER BY landed_at, fields, file_path, line_no
    ) = 1
),
logged AS (SELECT DISTINCT * FROM run_events),
definitions AS (
    SELECT *,
        row_number() OVER (PARTITION BY dataset ORDER BY logged_at DESC, event_id DESC) = 1
            AS is_latest
    FROM logged
    WHERE event_type = 'flow_definition' AND dataset IS NOT NULL
),
readable_snapshots AS (
    SELECT * EXCLUDE (written),
        CASE WHEN strftime(try_strptime(written, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                  = written
             THEN try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') END AS generated_at
    FROM (
        SELECT *, doc ->> 'generated_at' AS written
        FROM (
            SELECT *,
                CASE WHEN json_valid(document) AND regexp_matches(document, '^\s*\{')
                     THEN document END AS doc
            FROM published_snapshots
        )
        WHERE doc IS NOT NULL
    )
)
