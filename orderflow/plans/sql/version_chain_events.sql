SELECT h.order_id, h.start_at, p.start_at AS prior_start_at,
    h.customer_id, h.item_name, h.quantity, h.unit_price, h.order_date
FROM order_history h
LEFT JOIN order_history p
    ON p.order_id = h.order_id AND p.end_at = h.start_at AND p.start_at <> h.start_at
QUALIFY row_number() OVER (PARTITION BY h.order_id, h.start_at ORDER BY p.start_at DESC) = 1
    AND (h.customer_id, h.item_name, h.quantity, h.unit_price, h.order_date)
        IS DISTINCT FROM (p.customer_id, p.item_name, p.quantity, p.unit_price, p.order_date)
