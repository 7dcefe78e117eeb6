SELECT
    date_trunc('hour', published_at) AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (is_valid) AS landed_count,
    count(*) FILTER (is_logged) AS logged_count,
    count(*) FILTER (NOT is_valid AND NOT is_logged) AS dropped_count,
    sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
    max(msg_offset) AS last_offset
FROM parsed_messages JOIN (SELECT msg_offset, value FROM topic_messages) USING (msg_offset)
GROUP BY ALL
