SELECT day, count(*) AS event_count,
    count(*) FILTER (hour + INTERVAL 1 HOUR <= load_mark - INTERVAL 2 HOUR) AS lost_hourly,
    count(*) FILTER (day + INTERVAL 1 DAY <= load_mark - INTERVAL 2 HOUR) AS lost_daily
FROM marked_events
GROUP BY day
