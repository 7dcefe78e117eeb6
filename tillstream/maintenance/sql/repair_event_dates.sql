WITH dated AS (
    SELECT event_type, event_date, strftime("timestamp", '%Y-%m-%d') AS utc_date FROM landed
),
filings AS (
    SELECT event_type, event_date, false AS is_after, event_date <> utc_date AS moves FROM dated
    UNION ALL
    SELECT event_type, utc_date, true, event_date <> utc_date FROM dated
)
SELECT
    event_type,
    event_date,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (NOT is_after AND moves) AS moved_out,
    count(*) FILTER (is_after AND moves) AS moved_in,
    count(*) FILTER (is_after) AS rows_after
FROM filings
GROUP BY ALL
