WITH sent AS (
    SELECT event_id, event_type, "timestamp", true AS on_topic,
        row_number() OVER (PARTITION BY event_id, event_type, "timestamp") AS nth_copy
    FROM valid_messages
),
kept AS (
    SELECT event_id, event_type, "timestamp", true AS in_table,
        row_number() OVER (PARTITION BY event_id, event_type, "timestamp") AS nth_copy
    FROM landed
)
SELECT
    event_type,
    "timestamp"::DATE AS day,
    count(on_topic) AS message_count,
    count(in_table) AS table_rows,
    count(*) FILTER (in_table IS NULL) AS missing_rows,
    count(*) FILTER (on_topic IS NULL) AS surplus_rows
FROM sent FULL JOIN kept USING (event_id, event_type, "timestamp", nth_copy)
GROUP BY ALL
