WITH methods AS (
    SELECT payment_method AS method, count(*) AS method_attempts
    FROM first_sends
    WHERE event_type IN ('payment_success', 'payment_failure')
    GROUP BY payment_method
)
SELECT
    payment_method,
    failure_reason,
    count(*) AS failure_count,
    count(DISTINCT user_id) AS user_count,
    sum(counted_amount) AS failed_amount,
    method_attempts,
    count(*) / method_attempts AS failure_rate
FROM first_sends JOIN methods ON payment_method IS NOT DISTINCT FROM method
WHERE event_type = 'payment_failure'
GROUP BY payment_method, failure_reason, method_attempts
