SELECT
    ip_address,
    time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
    count(*) FILTER (NOT success) AS failed_logins,
    count(DISTINCT user_id) FILTER (NOT success) AS users_tried,
    count(*) FILTER (success) AS successful_logins
FROM first_sends
WHERE event_type = 'login' AND ip_address <> ''
GROUP BY ALL
HAVING failed_logins >= 5
