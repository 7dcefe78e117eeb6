WITH terms AS (
    SELECT
        lower(trim(search_query, ' ')) AS term,
        count(DISTINCT user_id) AS user_count,
        count(*) AS view_count,
        avg(duration_seconds) AS mean_duration_seconds
    FROM first_sends
    WHERE event_type = 'product_view' AND term <> ''
    GROUP BY term
)
SELECT (row_number() OVER (ORDER BY user_count DESC, view_count DESC, term))::INTEGER AS place, *
FROM terms
QUALIFY place <= 100
