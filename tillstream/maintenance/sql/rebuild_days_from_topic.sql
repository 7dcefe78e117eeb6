WITH all_rows AS (
    SELECT
        event_type, event_date, user_id,
        true AS was_there, event_date NOT IN ('2025-03-01', '2025-03-02') AS is_there
    FROM landed
    UNION ALL
    SELECT event_type, event_date, user_id, false, true
    FROM valid_messages
    WHERE event_date IN ('2025-03-01', '2025-03-02')
)
SELECT
    event_type,
    event_date,
    count(*) FILTER (was_there) AS rows_before,
    count(*) FILTER (is_there) AS rows_after,
    count(DISTINCT user_id) FILTER (is_there) AS users_after
FROM all_rows
GROUP BY ALL
