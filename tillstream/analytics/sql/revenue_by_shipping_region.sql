WITH shipped AS (
    SELECT
        user_id,
        counted_amount,
        (
            SELECT last(shipping_address ORDER BY checkout."timestamp", checkout.msg_offset)
            FROM first_sends AS checkout
            WHERE checkout.event_type = 'checkout'
                AND checkout.cart_id <> ''
                AND checkout.cart_id = payment.cart_id
                AND checkout."timestamp" <= payment."timestamp"
        ) AS address
    FROM first_sends AS payment
    WHERE event_type = 'payment_success'
)
SELECT
    address ->> 'state' AS state,
    address ->> 'city' AS city,
    count(*) AS payment_count,
    count(DISTINCT user_id) AS buyer_count,
    sum(counted_amount) AS revenue
FROM shipped
GROUP BY ALL
