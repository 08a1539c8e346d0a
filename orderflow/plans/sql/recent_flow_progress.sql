SELECT row_number() OVER (ORDER BY logged_at DESC, event_id DESC)::INT AS position,
    event_id, event_type, message, logged_at
FROM logged
WHERE event_type = 'flow_progress'
QUALIFY position <= 20
