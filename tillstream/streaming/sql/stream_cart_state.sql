SELECT
    cart_id,
    last(event_type ORDER BY event_type = 'payment_success', "timestamp", msg_offset) AS status,
    max("timestamp") AS updated_at,
    count(DISTINCT nullif(product_id, '')) FILTER (event_type = 'add_to_cart') AS product_count,
    sum(added_units)::BIGINT AS units,
    sum(added_value) AS cart_value
FROM first_sends
WHERE cart_id <> ''
    AND event_type IN ('add_to_cart', 'checkout', 'payment_success', 'payment_failure')
GROUP BY cart_id
