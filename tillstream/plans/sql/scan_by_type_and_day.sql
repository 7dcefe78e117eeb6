SELECT *
FROM landed
WHERE event_type IN ('payment_success', 'payment_failure')
    AND event_date BETWEEN '2025-02-01' AND '2025-02-14'
