WITH viewers AS (
    SELECT
        date_trunc('week', "timestamp")::DATE AS week_start,
        category,
        product_id,
        count(DISTINCT user_id) AS viewer_count
    FROM landed
    WHERE event_type = 'product_view' AND product_id <> '' AND category <> ''
    GROUP BY ALL
)
SELECT week_start, category, (row_number() OVER ranking)::INTEGER AS place, product_id, viewer_count
FROM viewers
WINDOW ranking AS (PARTITION BY week_start, category ORDER BY viewer_count DESC, product_id)
QUALIFY place <= 10
