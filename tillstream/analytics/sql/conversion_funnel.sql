WITH views AS (
    SELECT session_id, min("timestamp") AS viewed_at
    FROM landed
    WHERE session_id <> '' AND event_type = 'product_view'
    GROUP BY session_id
),
carts AS (
    SELECT session_id, min("timestamp") AS carted_at
    FROM landed JOIN views USING (session_id)
    WHERE event_type = 'add_to_cart' AND "timestamp" >= viewed_at
    GROUP BY session_id
),
checkouts AS (
    SELECT session_id, min("timestamp") AS checked_out_at
    FROM landed JOIN carts USING (session_id)
    WHERE event_type = 'checkout' AND "timestamp" >= carted_at
    GROUP BY session_id
),
payments AS (
    SELECT session_id, min("timestamp") AS paid_at
    FROM landed JOIN checkouts USING (session_id)
    WHERE event_type = 'payment_success' AND "timestamp" >= checked_out_at
    GROUP BY session_id
)
SELECT
    viewed_at::DATE AS day,
    count(*) AS viewed,
    count(carted_at) AS carted,
    count(checked_out_at) AS checked_out,
    count(paid_at) AS paid,
    count(paid_at) / count(*) AS conversion_rate
FROM views
LEFT JOIN carts USING (session_id)
LEFT JOIN checkouts USING (session_id)
LEFT JOIN payments USING (session_id)
GROUP BY ALL
