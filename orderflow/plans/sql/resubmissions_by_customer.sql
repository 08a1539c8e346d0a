SELECT customer_id, count(*) AS version_count, count(*) FILTER (NOT is_event) AS resend_count,
    resend_count / version_count AS resend_share,
    count(DISTINCT order_id) FILTER (NOT is_event) AS resent_orders
FROM versions
GROUP BY customer_id
HAVING resend_count > 0
