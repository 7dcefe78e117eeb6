SELECT
    msg_offset,
    make_timestamp(epoch_us(published_at)) AS published_at,
    hex(key) AS key_hex,
    sha256(value) AS value_sha256
FROM topic_messages
