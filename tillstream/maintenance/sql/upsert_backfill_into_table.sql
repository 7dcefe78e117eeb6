WITH winners AS (
    SELECT *
    FROM valid_backfill
    WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC, {table_columns}) = 1
)
SELECT * FROM landed WHERE event_id NOT IN (SELECT event_id FROM winners)
UNION ALL
SELECT * FROM winners
