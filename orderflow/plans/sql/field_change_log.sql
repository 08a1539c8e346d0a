SELECT n.order_id, n.created_time, field_name, o.created_time AS prior_created_time,
    old_text, new_text, old_number, new_number
FROM versions n
JOIN versions o ON o.order_id = n.order_id AND o.version_no = n.version_no - 1
JOIN LATERAL (
    VALUES
        ('customer_id', o.customer_id <> n.customer_id, o.customer_id, n.customer_id, NULL, NULL),
        ('item_name', o.item_name <> n.item_name, o.item_name, n.item_name, NULL, NULL),
        ('order_date', o.order_date <> n.order_date, o.fields.d, n.fields.d, NULL, NULL),
        ('quantity', o.quantity <> n.quantity, NULL, NULL, o.quantity::DOUBLE, n.quantity::DOUBLE),
        ('unit_price', o.unit_price <> n.unit_price, NULL, NULL, o.unit_price, n.unit_price)
) f(field_name, differs, old_text, new_text, old_number, new_number) ON differs
