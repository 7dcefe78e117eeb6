WITH sources AS (
    SELECT * FROM valid_messages
    WHERE event_id <> ''
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id, event_type, "timestamp")
)
SELECT
    landed.*, login_method, user_agent, success, search_query, referrer, duration_seconds,
    cart_id, was_wishlist_item, total_items, total_value,
    shipping_address ->> 'street' AS shipping_street,
    shipping_address ->> 'city' AS shipping_city,
    shipping_address ->> 'state' AS shipping_state,
    shipping_address ->> 'zip' AS shipping_zip,
    payment_method_selected, payment_method, transaction_id, failure_reason
FROM landed LEFT JOIN sources USING (event_id, event_type, "timestamp")
