WITH gaps AS (
    SELECT
        *,
        "timestamp" > lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp")
            + INTERVAL 30 MINUTE AS after_pause
    FROM valid_messages
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit
    FROM gaps
)
SELECT
    user_id,
    min("timestamp") AS start_time,
    max("timestamp") AS end_time,
    count(*) AS event_count,
    bool_or(event_type = 'payment_success') AS purchased
FROM numbered
GROUP BY user_id, visit
