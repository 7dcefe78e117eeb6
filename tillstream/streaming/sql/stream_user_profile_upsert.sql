SELECT
    user_id,
    count(*) AS message_count,
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen,
    last(device ORDER BY "timestamp", msg_offset) FILTER (device <> '') AS last_device,
    last(location ORDER BY "timestamp", msg_offset) FILTER (location <> '') AS last_location,
    last(ip_address ORDER BY "timestamp", msg_offset) FILTER (ip_address <> '') AS last_ip_address
FROM valid_messages
GROUP BY user_id
