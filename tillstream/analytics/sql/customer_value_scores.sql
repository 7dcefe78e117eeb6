WITH orders AS (
    SELECT
        user_id,
        max("timestamp") AS paid_at,
        round(max(if(abs(amount) <= 1e9, amount, 0)) * 100)::BIGINT AS cents
    FROM landed
    WHERE event_type = 'payment_success' AND order_id <> ''
    GROUP BY user_id, order_id
),
buyers AS (
    SELECT
        user_id,
        max(paid_at) AS last_purchase,
        count(*) AS order_count,
        sum(cents)::BIGINT AS spend_cents,
        count(*) OVER () AS everyone
    FROM orders
    GROUP BY user_id
)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // everyone)::INTEGER AS spend_score
FROM buyers
