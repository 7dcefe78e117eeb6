-- The backfill rows that land.
WITH timed AS (
    SELECT *, {event_time} AS "timestamp"
    FROM (SELECT * RENAME ("timestamp" AS time_text) FROM backfill_events)
)
SELECT {table_columns}
FROM (SELECT *, strftime("timestamp", '%Y-%m-%d') AS event_date FROM timed)
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
    AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
