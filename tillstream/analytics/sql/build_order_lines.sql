WITH paid AS (
    SELECT * FROM first_sends
    WHERE event_type = 'payment_success' AND order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", msg_offset) = 1
),
additions AS (
    SELECT paid.order_id, added.product_id, added.quantity, added.price
    FROM first_sends added
    JOIN paid ON paid.cart_id = added.cart_id AND paid."timestamp" >= added."timestamp"
    WHERE added.event_type = 'add_to_cart' AND added.cart_id <> '' AND added.product_id <> ''
        AND added.quantity > 0 AND isfinite(added.price) AND added.price > 0
    QUALIFY row_number() OVER (PARTITION BY added.msg_offset ORDER BY paid."timestamp", paid.msg_offset) = 1
),
lines AS (
    SELECT order_id, product_id, sum(quantity) AS units, sum(quantity * price) AS worth
    FROM additions GROUP BY ALL
)
SELECT
    order_id,
    lines.product_id,
    user_id,
    "timestamp" AS paid_at,
    coalesce(units, 0)::BIGINT AS units,
    coalesce(worth, 0) AS list_value,
    counted_amount * coalesce(worth / sum(worth) OVER (PARTITION BY order_id), 1) AS revenue
FROM paid LEFT JOIN lines USING (order_id)
