SELECT day, count(*) AS order_count
FROM marked_events
WHERE (day + INTERVAL 1 DAY <= run_mark - INTERVAL 2 HOUR) IS NOT TRUE
    AND day + INTERVAL 1 DAY <= final_mark - INTERVAL 2 HOUR
GROUP BY day
