SELECT
    msg_offset, event_id, user_id, session_id, location, device, "timestamp",
    product_id, category, search_query, referrer, duration_seconds
FROM valid_messages
WHERE event_type = 'product_view'
