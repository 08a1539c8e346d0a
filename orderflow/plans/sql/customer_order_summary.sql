SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount,
    avg(amount) AS avg_order_value, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    first(item_name ORDER BY item_orders DESC, item_name) AS top_item
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, item_name) AS item_orders
    FROM current_versions
)
GROUP BY customer_id
