SELECT
    checkout.msg_offset AS checkout_offset,
    payment.msg_offset AS payment_offset,
    checkout.cart_id,
    checkout."timestamp" AS checkout_time,
    payment.event_type AS payment_type,
    (epoch_us(payment."timestamp") - epoch_us(checkout."timestamp")) / 1e6 AS wait_seconds
FROM (FROM first_sends WHERE event_type = 'checkout') AS checkout
LEFT JOIN first_sends AS payment
    ON payment.event_type IN ('payment_success', 'payment_failure')
    AND payment.cart_id <> ''
    AND payment.cart_id = checkout.cart_id
    AND payment."timestamp" BETWEEN checkout."timestamp" AND checkout."timestamp" + INTERVAL 1 HOUR
