SELECT
    date_trunc('hour', "timestamp") AS hour_start,
    event_type,
    count(*) AS event_count,
    sum(counted_amount) AS amount_total
FROM valid_messages
GROUP BY ALL
