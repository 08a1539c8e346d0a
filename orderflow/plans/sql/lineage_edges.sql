SELECT source_dataset, dataset AS target_dataset, min(logged_at) AS first_seen,
    max(logged_at) AS last_seen, count(*) AS definition_count, bool_or(is_latest) AS is_current
FROM (SELECT *, unnest(list_distinct(details.inputs)) AS source_dataset FROM definitions)
GROUP BY source_dataset, dataset
