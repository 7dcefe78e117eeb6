WITH payloads AS (
    SELECT
        request_id,
        max(as_text) FILTER (name = 'product_id') AS product_id,
        max(as_text) FILTER (name = 'ip_address') AS ip_address,
        max(as_text) FILTER (name = 'category') AS category,
        max(as_text) FILTER (name = 'order_id') AS order_id,
        max(try_cast(as_text AS INTEGER)) FILTER (name = 'quantity' AND kind LIKE '%INT')
            AS quantity,
        max(try_cast(as_text AS DOUBLE)) FILTER (name = 'price' AND kind <> 'VARCHAR') AS price,
        max(try_cast(as_text AS DOUBLE)) FILTER (name = 'amount' AND kind <> 'VARCHAR') AS amount
    FROM request_members
    GROUP BY request_id
),
published AS (
    SELECT * REPLACE (try_cast(user_id AS INTEGER) AS user_id), {event_time} AS "timestamp"
    FROM checked_requests JOIN payloads USING (request_id)
    WHERE accepted
)
SELECT {table_columns}
FROM (SELECT *, strftime("timestamp", '%Y-%m-%d') AS event_date FROM published)
WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
