SELECT hour, count(*) AS order_count
FROM marked_events
WHERE hour >= TIMESTAMP '2025-03-31' AND hour + INTERVAL 1 HOUR <= final_mark - INTERVAL 2 HOUR
GROUP BY hour
