-- Every failed check of every request, with its place in the order of checks.
SELECT request_id, 'body' AS field_name, 'malformed' AS problem, 0 AS place
FROM checked_requests
WHERE NOT is_object
UNION ALL
SELECT request.request_id, field_name, if(member.name IS NULL, 'missing', 'wrong_type'), place
FROM checked_requests AS request
JOIN LATERAL (
    VALUES
        (1, 'event_id', event_id IS NULL),
        (2, 'event_type', event_type IS NULL),
        (3, 'user_id', user_id IS NULL),
        (4, 'session_id', session_id IS NULL),
        (5, 'location', location IS NULL),
        (6, 'device', device IS NULL),
        (7, 'timestamp', time_text IS NULL)
) AS checks (place, field_name, fails) ON fails
LEFT JOIN request_members AS member
    ON member.request_id = request.request_id AND member.name = field_name
WHERE is_object
