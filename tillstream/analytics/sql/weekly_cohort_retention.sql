WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', "timestamp")::DATE AS week FROM landed
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM active
    GROUP BY user_id
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(*) AS active_users,
    cohort_users,
    count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
