SELECT
    checkout.msg_offset,
    checkout.cart_id,
    checkout.total_items,
    sum(line.added_units)::BIGINT AS line_items,
    checkout.total_value,
    sum(line.added_value) AS line_value
FROM first_sends AS checkout
JOIN first_sends AS line
    ON line.cart_id = checkout.cart_id AND line."timestamp" <= checkout."timestamp"
WHERE checkout.event_type = 'checkout' AND checkout.cart_id <> ''
GROUP BY checkout.msg_offset, checkout.cart_id, checkout.total_items, checkout.total_value
HAVING checkout.total_items <> line_items
    OR isfinite(checkout.total_value) AND abs(checkout.total_value - line_value) > 0.005
