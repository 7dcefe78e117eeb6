SELECT
    [
        'event_type,device,location', 'event_type,device', 'event_type,location', 'event_type',
        'device,location', 'device', 'location', ''
    ][1 + grouping(event_type, device, location)] AS grouped_by,
    event_type,
    device,
    location,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM landed
GROUP BY CUBE (event_type, device, location)
HAVING count(*) > 0
