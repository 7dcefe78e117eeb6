SELECT
    request_id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    body,
    string_agg(field_name || ':' || problem, ',' ORDER BY place) AS errors
FROM api_requests JOIN request_errors USING (request_id)
GROUP BY ALL
