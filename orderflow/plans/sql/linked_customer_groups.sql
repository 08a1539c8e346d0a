WITH RECURSIVE
buyers AS (SELECT DISTINCT order_id, customer_id FROM staged),
links AS (
    SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
    FROM buyers x JOIN buyers y ON x.order_id = y.order_id AND x.customer_id <> y.customer_id
),
-- Walk out from every customer who is less than all their neighbours.
reached(origin, customer_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id AND b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
