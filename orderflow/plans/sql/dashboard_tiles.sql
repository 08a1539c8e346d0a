WITH figures AS (
    SELECT snapshot_id, doc,
        coalesce(doc ->> '$.summary.total_amount_cumulative', '0')::DECIMAL(38, 3) AS total,
        coalesce(doc ->> '$.summary.avg_order_value_cumulative', '0')::DECIMAL(38, 2) AS average,
        coalesce(doc ->> '$.summary.rejection_rate_cumulative', '0')::DECIMAL(30, 3) AS rate
    FROM readable_snapshots
)
SELECT snapshot_id, unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest([
        'Total Orders', 'Orders (24h)', 'Total Amount', 'Avg Order Value', 'Most Popular Item',
        'Rejection Rate'
    ]) AS label,
    unnest([
        coalesce(doc ->> '$.summary.order_count_cumulative', '0'),
        coalesce(doc ->> '$.summary.order_count_rolling_24h', '0'),
        '$' || format('{:,}', trunc(total)::BIGINT)
            || rtrim(rtrim(right(total::VARCHAR, 4), '0'), '.'),
        '$' || average,
        coalesce(doc ->> '$.top_items[0].item_name', '—') || ' (' || coalesce(
            doc ->> '$.top_items[0].order_count', doc ->> '$.top_items[0].total_quantity', '0'
        ) || ')',
        (rate * 100)::DECIMAL(30, 1) || '%'
    ]) AS value
FROM figures
