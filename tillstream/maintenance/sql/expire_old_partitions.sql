SELECT
    event_type,
    event_date,
    count(*) FILTER (event_date >= '2025-02-01') AS rows_kept,
    count(*) FILTER (event_date < '2025-02-01') AS rows_archived
FROM landed
GROUP BY event_type, event_date
