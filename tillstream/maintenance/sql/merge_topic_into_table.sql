SELECT * FROM landed
UNION ALL
SELECT {table_columns}
FROM first_sends
WHERE event_id <> '' AND event_id NOT IN (SELECT event_id FROM landed)
