WITH marked AS (
    SELECT *, max("timestamp") OVER (PARTITION BY user_id) >= '2025-01-20' AS stays FROM landed
)
SELECT
    event_type,
    event_date,
    count(*) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(DISTINCT user_id) FILTER (stays) AS users_after
FROM marked
GROUP BY event_type, event_date
