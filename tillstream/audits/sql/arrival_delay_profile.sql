WITH delays AS (
    SELECT
        published_at::DATE AS day,
        event_date,
        (epoch_us(published_at) - epoch_us("timestamp")) / 1e6 AS delay,
        CASE
            WHEN delay < 0 THEN 'early'
            WHEN delay < 60 THEN 'under_1m'
            WHEN delay < 3600 THEN 'under_1h'
            WHEN delay < 86400 THEN 'under_1d'
            ELSE 'longer'
        END AS band
    FROM valid_messages
)
SELECT
    day,
    band,
    count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
    count(DISTINCT event_date) AS event_days,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY day, band
