SELECT
    cart_id,
    last(user_id ORDER BY "timestamp", msg_offset) AS user_id,
    max("timestamp") AS last_activity,
    CASE
        WHEN bool_or(event_type = 'payment_failure') THEN 'payment'
        WHEN bool_or(event_type = 'checkout') THEN 'checkout'
        ELSE 'cart'
    END AS stage,
    sum(added_units)::BIGINT AS units,
    sum(added_value) AS cart_value
FROM first_sends
WHERE cart_id <> ''
    AND event_type IN ('add_to_cart', 'checkout', 'payment_success', 'payment_failure')
GROUP BY cart_id
HAVING bool_or(event_type = 'add_to_cart')
    AND NOT bool_or(event_type = 'payment_success')
    AND last_activity + INTERVAL 24 HOUR <= (SELECT max(published_at) FROM parsed_messages)
