SELECT event_type, count(*) AS event_count FROM landed_events GROUP BY event_type
