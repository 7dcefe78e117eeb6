WITH received AS (
    SELECT event_id, make_timestamp(epoch_us(min(received_at))) AS received_at
    FROM checked_requests
    WHERE accepted AND event_id <> ''
    GROUP BY event_id
),
published AS (SELECT event_id, min(published_at) AS published_at FROM parsed_messages GROUP BY ALL),
delays AS (
    SELECT received_at, (epoch_us(published_at) - epoch_us(received_at)) / 1e6 AS delay
    FROM received LEFT JOIN published USING (event_id)
)
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS accepted_events,
    count(delay) AS published_events,
    count(*) FILTER (delay > 1) AS slow_events,
    avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
