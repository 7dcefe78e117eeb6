SELECT
    msg_offset,
    published_at,
    event_id,
    concat_ws(
        ',',
        if(event_id IS NULL, 'event_id', NULL),
        if(event_type IS NULL, 'event_type', NULL),
        if(user_id IS NULL, 'user_id', NULL),
        if("timestamp" IS NULL, 'timestamp', NULL)
    ) AS missing_fields,
    octet_length(value) AS value_bytes
FROM parsed_messages JOIN (SELECT msg_offset, value FROM topic_messages) USING (msg_offset)
WHERE NOT is_valid
