WITH first_errors AS (
    SELECT request_id, arg_min(if(place = 0, problem, problem || '_' || field_name), place) AS error
    FROM request_errors
    GROUP BY request_id
)
SELECT
    if(error IS NULL, 'accepted', 'rejected') AS outcome,
    coalesce(error, 'ok') AS reason,
    count(*) AS event_count
FROM api_requests LEFT JOIN first_errors USING (request_id)
GROUP BY ALL
