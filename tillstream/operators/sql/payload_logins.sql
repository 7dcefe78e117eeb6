SELECT
    msg_offset, event_id, user_id, session_id, location, device, "timestamp",
    ip_address, login_method, user_agent, success
FROM valid_messages
WHERE event_type = 'login'
