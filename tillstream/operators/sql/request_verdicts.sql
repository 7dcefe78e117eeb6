SELECT
    request_id, event_id, event_type, user_id, session_id, location, device,
    time_text AS "timestamp", accepted
FROM checked_requests
