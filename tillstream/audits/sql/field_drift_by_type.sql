WITH counted AS (SELECT *, count(*) OVER (PARTITION BY event_type) AS of_type FROM valid_messages)
SELECT
    event_type,
    name AS field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_kind,
    min(published_at)::DATE AS first_day,
    max(published_at)::DATE AS last_day,
    count(*) AS message_count,
    count(*) / max(of_type) AS share
FROM counted JOIN message_members USING (msg_offset)
GROUP BY ALL
