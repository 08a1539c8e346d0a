SELECT item_name, count(*) AS event_count, sum(amount) AS gross_amount,
    count(*) FILTER (is_last) AS order_count,
    coalesce(sum(amount) FILTER (is_last), 0) AS net_amount,
    coalesce(sum(amount) FILTER (NOT is_last), 0) AS superseded_amount
FROM (
    SELECT *, version_no = max(version_no) OVER (PARTITION BY order_id) AS is_last
    FROM change_events
)
GROUP BY item_name
