SELECT
    event_type,
    event_date,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    max("timestamp") AS last_time,
    bool_or(is_new) AS refreshed
FROM (
    SELECT *, false AS is_new FROM landed
    UNION ALL
    SELECT {table_columns}, true FROM valid_messages WHERE published_at >= '2025-03-03'
)
GROUP BY ALL
