SELECT day, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
    sum(amount) AS total_amount
FROM (SELECT DISTINCT created_at::DATE AS day FROM versions)
JOIN versions ON created_at::DATE <= day AND (end_at IS NULL OR day < left(end_at, 10)::DATE)
GROUP BY day
