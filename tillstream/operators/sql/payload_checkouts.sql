SELECT
    msg_offset, event_id, user_id, session_id, location, device, "timestamp",
    cart_id, total_items, total_value,
    shipping_address ->> 'street' AS shipping_street,
    shipping_address ->> 'city' AS shipping_city,
    shipping_address ->> 'state' AS shipping_state,
    shipping_address ->> 'zip' AS shipping_zip,
    payment_method_selected
FROM valid_messages
WHERE event_type = 'checkout'
