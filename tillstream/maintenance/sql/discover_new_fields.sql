WITH known AS (SELECT column_name FROM (DESCRIBE landed_events))
SELECT
    name AS field_name,
    CASE
        WHEN bool_and(kind = 'NULL') THEN 'STRING'
        WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'BOOLEAN'
        WHEN bool_and(kind = 'NULL' OR kind LIKE '%INT' AND try_cast(as_text AS BIGINT) IS NOT NULL)
            THEN 'BIGINT'
        WHEN bool_and(kind = 'NULL' OR as_double IS NOT NULL) THEN 'DOUBLE'
        ELSE 'STRING'
    END AS column_type,
    count(*) AS message_count,
    count(*) OVER (PARTITION BY lower(name)) = 1 AND lower(name) NOT IN (FROM known) AS added
FROM message_members SEMI JOIN valid_messages USING (msg_offset)
WHERE name NOT IN (FROM known)
GROUP BY name
