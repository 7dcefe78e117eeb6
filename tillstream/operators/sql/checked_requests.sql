-- Every request with those of its envelope fields that fit, and the gate's verdict.
WITH envelopes AS (
    SELECT
        request_id,
        received_at,
        coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS is_object,
        max(as_text) FILTER (name = 'event_id' AND kind = 'VARCHAR') AS event_id,
        max(as_text) FILTER (name = 'event_type' AND kind = 'VARCHAR') AS event_type,
        max(try_cast(as_text AS BIGINT)) FILTER (
            name = 'user_id'
            AND regexp_full_match(as_text, if(kind = 'VARCHAR', ' *[+-]?\d+ *', '-?\d+(\.0+)?'))
        ) AS user_id,
        max(as_text) FILTER (name = 'session_id' AND kind = 'VARCHAR') AS session_id,
        max(as_text) FILTER (name = 'location' AND kind = 'VARCHAR') AS location,
        max(as_text) FILTER (name = 'device' AND kind = 'VARCHAR') AS device,
        max(as_text) FILTER (name = 'timestamp' AND kind = 'VARCHAR') AS time_text
    FROM api_requests LEFT JOIN request_members USING (request_id)
    GROUP BY request_id, received_at, body
)
SELECT
    *,
    (event_id || event_type || user_id || session_id || location || device || time_text)
        IS NOT NULL AS accepted
FROM envelopes
