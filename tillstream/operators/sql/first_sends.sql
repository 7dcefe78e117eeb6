-- The valid messages that don't repeat the non-empty id of an earlier one.
SELECT *
FROM valid_messages
QUALIFY event_id = '' OR msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
