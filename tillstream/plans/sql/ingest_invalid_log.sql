SELECT
    event_id, event_type, user_id, product_id, session_id, location, device, "timestamp",
    ip_address, category, quantity, price, order_id, amount, event_date
FROM parsed_messages
WHERE is_logged
