SELECT
    session_id,
    count(*) AS message_count,
    count(*) FILTER ("timestamp"::DATE <> published_at::DATE) AS on_other_day,
    max(epoch_us("timestamp") - epoch_us(published_at)) / 1e6 AS clock_error_seconds
FROM valid_messages
WHERE session_id <> ''
GROUP BY session_id
HAVING clock_error_seconds NOT BETWEEN -365 * 86400 AND 60
