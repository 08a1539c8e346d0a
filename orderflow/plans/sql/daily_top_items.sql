SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, item_name)::INT AS item_rank,
    item_name, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share
FROM (SELECT order_date::DATE AS day, item_name FROM current_versions)
GROUP BY day, item_name
QUALIFY item_rank <= 5
