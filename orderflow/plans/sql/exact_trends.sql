SELECT grain, date_trunc(grain, order_date)::TIMESTAMP AS period_start, count(*) AS order_count,
    count(DISTINCT order_id) AS distinct_orders, sum(amount) AS total_amount
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM change_events)
GROUP BY ALL
