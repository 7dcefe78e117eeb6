WITH active AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, "timestamp"::DATE AS day FROM landed)
)
SELECT
    days.day,
    count(*) FILTER (active.day = days.day) AS daily_users,
    count(DISTINCT user_id) FILTER (active.day > days.day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(*) FILTER (first_day = days.day) AS new_users
FROM (SELECT DISTINCT day FROM active) AS days
JOIN active ON active.day BETWEEN days.day - 29 AND days.day
GROUP BY days.day
