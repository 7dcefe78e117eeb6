WITH attempts AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        event_type
    FROM first_sends
    WHERE event_type IN ('payment_success', 'payment_failure')
)
SELECT
    window_start,
    count(*) AS attempt_count,
    count(*) FILTER (event_type = 'payment_failure') AS failure_count,
    failure_count / attempt_count AS failure_rate
FROM attempts
GROUP BY window_start
HAVING failure_count >= 3 AND failure_rate >= 0.5
