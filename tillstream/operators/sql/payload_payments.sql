SELECT
    msg_offset, event_id, user_id, session_id, location, device, "timestamp",
    event_type, order_id, cart_id, amount, payment_method, transaction_id, failure_reason
FROM valid_messages
WHERE event_type IN ('payment_success', 'payment_failure')
