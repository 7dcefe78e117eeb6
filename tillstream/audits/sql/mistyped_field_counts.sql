WITH checked AS (
    SELECT
        published_at::DATE AS day,
        name AS field_name,
        CASE
            WHEN name IN ('user_id', 'quantity', 'duration_seconds', 'total_items')
                THEN as_int IS NULL
            WHEN name IN ('price', 'amount', 'total_value') THEN as_double IS NULL
            WHEN name IN ('success', 'was_wishlist_item') THEN as_boolean IS NULL
            WHEN name = 'timestamp' THEN "timestamp" IS NULL
        END AS is_lost
    FROM message_members JOIN parsed_messages USING (msg_offset)
    WHERE kind <> 'NULL'
)
SELECT day, field_name, count(*) AS sent_count, count(*) FILTER (is_lost) AS lost_count
FROM checked
WHERE is_lost IS NOT NULL
GROUP BY ALL
