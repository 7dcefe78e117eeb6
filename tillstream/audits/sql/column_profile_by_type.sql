SELECT
    event_type,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count
FROM (
    -- Adding zero turns -0.0 into 0.0.
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (price + 0.0 AS price, amount + 0.0 AS amount) FROM landed)
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (event_type))))
GROUP BY ALL
