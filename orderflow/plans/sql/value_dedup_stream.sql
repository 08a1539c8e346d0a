SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, min(run_no) AS run_no
FROM staged
JOIN (
    SELECT run_no, max(max(order_date)) OVER (
        ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run_mark
    FROM staged
    GROUP BY run_no
) USING (run_no)
WHERE (order_date <= run_mark - INTERVAL 2 HOUR) IS NOT TRUE
GROUP BY ALL
