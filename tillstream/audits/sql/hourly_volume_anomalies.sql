WITH hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT "timestamp"::DATE AS day FROM landed)
),
counts AS (
    SELECT hour_start, count("timestamp") AS events
    FROM hours LEFT JOIN landed ON date_trunc('hour', "timestamp") = hour_start
    GROUP BY hour_start
)
SELECT
    judged.hour_start,
    judged.events AS event_count,
    avg(earlier.events) AS baseline_mean,
    stddev_samp(earlier.events) AS baseline_stddev,
    if(judged.events > avg(earlier.events), 'surge', 'drop') AS direction
FROM counts AS judged
JOIN counts AS earlier
    ON hour(earlier.hour_start) = hour(judged.hour_start)
    AND date_diff('day', earlier.hour_start, judged.hour_start) BETWEEN 1 AND 14
GROUP BY judged.hour_start, judged.events
HAVING count(*) = 14
    AND 13 * (14 * judged.events - sum(earlier.events)) ** 2
        > 9 * 14 * (14 * sum(earlier.events ** 2) - sum(earlier.events) ** 2)
