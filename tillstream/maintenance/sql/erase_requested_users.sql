WITH owners AS (
    SELECT msg_offset, try_cast(as_text AS BIGINT) AS owner
    FROM message_members
    WHERE name = 'user_id' AND if(kind = 'VARCHAR', regexp_full_match(as_text, '[0-9]+'), as_double % 1 = 0)
),
held AS (
    SELECT user_id::BIGINT AS user_id, 'table' AS store, NULL AS asked FROM landed_events
    UNION ALL
    SELECT owner, unnest(if(is_valid, ['archive'], ['archive', 'quarantine'])), NULL
    FROM parsed_messages LEFT JOIN owners USING (msg_offset)
    UNION ALL
    SELECT user_id, NULL, make_timestamp(epoch_us(requested_at))
    FROM erasure_requests WHERE user_id IS NOT NULL
)
SELECT
    user_id,
    min(asked) AS requested_at,
    count(*) FILTER (store = 'table') AS table_before,
    if(requested_at IS NULL, table_before, 0) AS table_after,
    count(*) FILTER (store = 'archive') AS archive_before,
    if(requested_at IS NULL, archive_before, 0) AS archive_after,
    count(*) FILTER (store = 'quarantine') AS quarantine_before,
    if(requested_at IS NULL, quarantine_before, 0) AS quarantine_after
FROM held
GROUP BY user_id
