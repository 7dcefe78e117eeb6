SELECT event_id, time_text, {event_time} AS "timestamp"
FROM (SELECT event_id, "timestamp" AS time_text FROM backfill_events)
