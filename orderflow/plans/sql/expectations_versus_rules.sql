SELECT coalesce(rejection_reason, 'valid') AS outcome,
    concat_ws(',',
        if(valid_amount, NULL, 'valid_amount'),
        if(valid_order_date, NULL, 'valid_order_date'),
        if(valid_quantity, NULL, 'valid_quantity'),
        if(valid_required_fields, NULL, 'valid_required_fields')) AS failed_expectations,
    count(*) AS row_count
FROM checked
GROUP BY ALL
