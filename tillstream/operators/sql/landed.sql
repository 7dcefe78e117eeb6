-- The landed events with their time as a plain UTC timestamp, whatever the session's zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM landed_events
