-- An expression: the column time_text read as a UTC timestamp, or null.
CASE
    WHEN regexp_full_match(trim(time_text), '\d{4}(-\d\d){0,2}')
        THEN try_cast(left(trim(time_text) || '-01-01', 10) AS TIMESTAMP)
    WHEN regexp_full_match(trim(time_text), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(trim(time_text) AS TIMESTAMP)
    WHEN regexp_full_match(trim(time_text), '\d{4}-\d\d-\d\d[T ][\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(trim(time_text) AS TIMESTAMPTZ)))
END
