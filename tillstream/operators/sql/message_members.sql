-- The last value of each top-level name of each message, read as every type that it fits.
WITH texts AS (
    SELECT msg_offset, regexp_replace(decode(value, 'replace'), '[^}]*$', '') AS text
    FROM topic_messages
)
SELECT
    msg_offset,
    member.key AS name,
    member.type AS kind,
    member.value AS sent,
    member.value ->> '$' AS as_text,
    if(kind IN ('BIGINT', 'UBIGINT'), try_cast(as_text AS INTEGER), NULL) AS as_int,
    if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(as_text AS DOUBLE), NULL) AS as_double,
    if(kind = 'BOOLEAN', as_text = 'true', NULL) AS as_boolean
FROM texts, json_each(if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, '{}')) AS member
QUALIFY row_number() OVER (PARTITION BY msg_offset, member.key ORDER BY member.id DESC) = 1
