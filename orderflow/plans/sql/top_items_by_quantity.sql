SELECT row_number() OVER (ORDER BY sum(quantity) DESC, item_name)::INT AS item_rank, item_name,
    sum(quantity)::BIGINT AS total_quantity
FROM current_versions
GROUP BY item_name
QUALIFY item_rank <= 5
