WITH entries AS (
    SELECT snapshot_id, chart, unnest(list) AS entry, generate_subscripts(list, 1)::INT AS position
    FROM (
        SELECT snapshot_id, unnest(['hourly', 'daily', 'leaderboard']) AS chart,
            unnest([
                json_extract(doc, '$.hourly_volume_24h[*]'),
                json_extract(doc, '$.daily_volume_all_time[*]'),
                json_extract(doc, '$.top_items[*]')
            ]) AS list
        FROM readable_snapshots
    )
)
SELECT snapshot_id, chart, position,
    CASE chart WHEN 'hourly' THEN substr(entry ->> 'hour', 12, 2)
               WHEN 'daily' THEN entry ->> 'date'
               ELSE entry ->> 'item_name' END AS label,
    CASE chart WHEN 'leaderboard' THEN coalesce(entry ->> 'order_count', entry ->> 'total_quantity')
               ELSE entry ->> 'count' END::BIGINT AS value
FROM entries
UNION ALL
SELECT snapshot_id, 'scd2', unnest([1, 2]), unnest(['Active', 'Superseded']),
    unnest([doc ->> '$.scd2.active_rows', doc ->> '$.scd2.superseded_rows'])::BIGINT
FROM readable_snapshots
