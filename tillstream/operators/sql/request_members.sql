-- The last value of each top-level name of each request body that is one JSON object.
SELECT request_id, member.key AS name, member.type AS kind, member.value ->> '$' AS as_text
FROM api_requests,
    json_each(if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, '{}')) AS member
QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
