WITH credited AS (
    SELECT
        user_id,
        counted_amount,
        (
            SELECT last(referrer ORDER BY seen."timestamp", seen.msg_offset)
            FROM first_sends AS seen
            WHERE seen.event_type = 'product_view'
                AND seen.referrer <> ''
                AND seen.user_id = payment.user_id
                AND seen."timestamp"
                    BETWEEN payment."timestamp" - INTERVAL 168 HOUR AND payment."timestamp"
        ) AS referrer
    FROM first_sends AS payment
    WHERE event_type = 'payment_success'
)
SELECT
    referrer,
    count(*) AS payment_count,
    count(DISTINCT user_id) AS buyer_count,
    sum(counted_amount) AS revenue
FROM credited
GROUP BY referrer
