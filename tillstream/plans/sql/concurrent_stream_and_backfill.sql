SELECT event_type, event_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids
FROM (SELECT {table_columns} FROM valid_messages UNION ALL SELECT * FROM valid_backfill)
GROUP BY ALL
