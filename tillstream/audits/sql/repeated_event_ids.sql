SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT landed) AS versions,
    count(DISTINCT (event_type, event_date)) AS partition_count,
    min("timestamp") AS first_time,
    max("timestamp") AS last_time
FROM landed
WHERE event_id <> ''
GROUP BY event_id
HAVING count(*) > 1
