SELECT
    request_id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    event_id,
    event_type,
    session_id
FROM checked_requests AS request ANTI JOIN parsed_messages USING (event_id)
WHERE accepted AND request.received_at <= (SELECT max(published_at) FROM topic_messages)
