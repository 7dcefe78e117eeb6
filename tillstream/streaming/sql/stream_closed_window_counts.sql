SELECT
    hour_start,
    event_type,
    count(*) FILTER (published_at < hour_start + INTERVAL 75 MINUTE) AS on_time_count,
    count(*) FILTER (published_at >= hour_start + INTERVAL 75 MINUTE) AS late_count
FROM (SELECT *, date_trunc('hour', "timestamp") AS hour_start FROM valid_messages)
GROUP BY hour_start, event_type
