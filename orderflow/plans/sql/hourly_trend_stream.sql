SELECT hour, count(*) AS order_count
FROM marked_events
WHERE (hour + INTERVAL 1 HOUR <= run_mark - INTERVAL 2 HOUR) IS NOT TRUE
    AND hour + INTERVAL 1 HOUR <= final_mark - INTERVAL 2 HOUR
GROUP BY hour
