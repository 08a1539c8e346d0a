SELECT row_number() OVER (ORDER BY count(*) DESC, item_name)::INT AS item_rank, item_name,
    count(*) AS order_count
FROM current_versions
GROUP BY item_name
QUALIFY item_rank <= 5
