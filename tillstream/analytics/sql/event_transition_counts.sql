WITH transitions AS (
    SELECT
        event_type AS from_type,
        lead(event_type) OVER in_order AS to_type,
        (epoch_us(lead("timestamp") OVER in_order) - epoch_us("timestamp")) / 1e6 AS gap
    FROM (SELECT DISTINCT session_id, "timestamp", event_id, event_type FROM landed)
    WHERE session_id <> ''
    WINDOW in_order AS (PARTITION BY session_id ORDER BY "timestamp", event_id, event_type)
)
SELECT
    from_type,
    to_type,
    count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
    avg(gap) AS mean_gap_seconds
FROM transitions
GROUP BY from_type, to_type
