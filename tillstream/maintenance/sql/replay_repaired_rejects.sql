WITH user_ids AS (
    SELECT msg_offset, try_cast(as_text AS INTEGER) AS repaired_user_id
    FROM message_members
    WHERE name = 'user_id' AND regexp_full_match(as_text, if(kind = 'VARCHAR', '\d+', '-?\d+\.0+'))
),
repaired AS (
    SELECT * EXCLUDE (event_date) REPLACE (
        coalesce(user_id, repaired_user_id) AS user_id,
        CASE
            WHEN regexp_full_match(time_text, '\d{10}') THEN epoch_ms(time_text::BIGINT * 1000)
            WHEN regexp_full_match(time_text, '\d{13}') THEN epoch_ms(time_text::BIGINT)
            ELSE "timestamp"
        END AS "timestamp"
    )
    FROM parsed_messages LEFT JOIN user_ids USING (msg_offset)
    WHERE NOT is_valid AND NOT is_logged
)
SELECT msg_offset, {table_columns}
FROM (SELECT *, strftime("timestamp", '%Y-%m-%d') AS event_date FROM repaired)
WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
