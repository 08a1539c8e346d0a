SELECT order_id, item_name, unit_price, median_price
FROM current_versions
JOIN (
    SELECT item_name, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM current_versions
    GROUP BY item_name
    HAVING count(*) >= 5
) USING (item_name)
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
