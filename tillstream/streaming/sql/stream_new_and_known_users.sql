WITH placed AS (
    SELECT
        *,
        CASE
            WHEN user_id IN (SELECT user_id FROM landed WHERE event_type = 'payment_success')
                THEN 'buyer'
            WHEN user_id IN (SELECT user_id FROM landed) THEN 'visitor'
            ELSE 'new'
        END AS standing
    FROM valid_messages
)
SELECT
    "timestamp"::DATE AS day,
    standing,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (event_type = 'payment_success') AS payment_count
FROM placed
GROUP BY ALL
