-- Read as a message, a body may have text after its object.
WITH as_messages AS (
    SELECT request_id, member.key AS name, member.type AS kind, member.value ->> '$' AS as_text
    FROM (SELECT request_id, regexp_replace(body, '[^}]*$', '') AS text FROM api_requests),
        json_each(if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, '{}')) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
),
readable AS (
    SELECT request_id, count(*) AS required_fields
    FROM (SELECT *, as_text AS time_text FROM as_messages)
    WHERE name IN ('event_id', 'event_type') AND kind <> 'NULL'
        OR name = 'user_id' AND kind LIKE '%INT' AND try_cast(as_text AS INTEGER) IS NOT NULL
        OR name = 'timestamp' AND {event_time} IS NOT NULL
    GROUP BY request_id
)
SELECT
    accepted AS gate_accepts,
    coalesce(required_fields = 4, false) AS valid_if_direct,
    accepted AND try_cast(user_id AS INTEGER) IS NOT NULL AND {event_time} IS NOT NULL
        AS lands_after_gate,
    count(*) AS request_count,
    min(request_id) AS first_request_id
FROM checked_requests LEFT JOIN readable USING (request_id)
GROUP BY ALL
