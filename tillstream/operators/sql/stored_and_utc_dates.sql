SELECT event_date, strftime("timestamp", '%Y-%m-%d') AS utc_date, count(*) AS row_count
FROM landed
GROUP BY ALL
