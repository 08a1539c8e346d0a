SELECT delay_hours, count(order_id) AS lost_events,
    count(order_id) / greatest((SELECT count(*) FROM change_events), 1) AS lost_share,
    coalesce(sum(amount), 0) AS lost_amount
FROM (VALUES (0), (1), (2), (6), (24), (72), (168)) delays(delay_hours)
LEFT JOIN marked_events ON hour + INTERVAL 1 HOUR <= load_mark - to_hours(delay_hours)
GROUP BY delay_hours
