WITH daily AS (
    SELECT "timestamp"::DATE AS day, product_id, count(*) AS views
    FROM valid_messages
    WHERE event_type = 'product_view' AND product_id <> ''
    GROUP BY ALL
),
compared AS (
    SELECT
        today.day,
        today.product_id,
        today.views AS view_count,
        coalesce(yesterday.views, 0) AS previous_count
    FROM daily AS today
    LEFT JOIN daily AS yesterday
        ON yesterday.product_id = today.product_id AND yesterday.day = today.day - 1
)
SELECT day, (row_number() OVER ranking)::INTEGER AS place, product_id, view_count, previous_count
FROM compared
WHERE view_count > previous_count
WINDOW ranking AS (PARTITION BY day ORDER BY view_count - previous_count DESC, product_id)
QUALIFY place <= 10
