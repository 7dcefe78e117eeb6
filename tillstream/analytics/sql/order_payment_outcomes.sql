SELECT
    order_id,
    count(DISTINCT event_id) FILTER (event_type = 'payment_success') AS success_count,
    count(DISTINCT event_id) FILTER (event_type = 'payment_failure') AS failure_count,
    min("timestamp") AS first_attempt,
    min("timestamp") FILTER (event_type = 'payment_success') AS paid_at,
    CASE
        WHEN success_count = 0 THEN 'failed'
        WHEN success_count >= 2 THEN 'charged_twice'
        WHEN min("timestamp") FILTER (event_type = 'payment_failure') <= paid_at THEN 'recovered'
        ELSE 'paid'
    END AS status
FROM landed
WHERE event_type IN ('payment_success', 'payment_failure') AND order_id <> ''
GROUP BY order_id
