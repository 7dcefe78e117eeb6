WITH counted AS (
    SELECT
        "timestamp"::DATE AS day,
        event_type = 'payment_success' AS succeeded,
        if(isfinite(amount), amount, 0) AS paid
    FROM landed
    WHERE event_type IN ('payment_success', 'payment_failure')
    QUALIFY event_id = ''
        OR row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", event_type, amount) = 1
)
SELECT
    day,
    count(*) FILTER (succeeded) AS payment_count,
    sum(if(succeeded, paid, 0)) AS revenue,
    count(*) FILTER (NOT succeeded) AS failure_count,
    sum(if(succeeded, 0, paid)) AS failed_amount,
    sum(revenue) OVER (ORDER BY day) AS cumulative_revenue
FROM counted
GROUP BY day
