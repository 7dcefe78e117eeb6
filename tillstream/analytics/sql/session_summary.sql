SELECT
    session_id,
    first(user_id ORDER BY "timestamp", user_id) AS user_id,
    count(DISTINCT user_id) AS user_count,
    min("timestamp") AS start_time,
    max("timestamp") AS end_time,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'product_view') AS view_count,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_add_count,
    count(DISTINCT nullif(product_id, '')) AS product_count,
    bool_or(event_type = 'payment_success') AS purchased
FROM (SELECT DISTINCT * FROM landed WHERE session_id <> '')
GROUP BY session_id
