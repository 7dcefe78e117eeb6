SELECT *
FROM landed
QUALIFY event_id = ''
    OR row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", {table_columns}) = 1
