-- Every message with all known fields, null where they are missing or mistyped.
WITH fields AS (
    SELECT
        msg_offset,
        make_timestamp(epoch_us(published_at)) AS published_at,
        max(as_text) FILTER (name = 'event_id') AS event_id,
        max(as_text) FILTER (name = 'event_type') AS event_type,
        max(as_int) FILTER (name = 'user_id') AS user_id,
        max(as_text) FILTER (name = 'session_id') AS session_id,
        max(as_text) FILTER (name = 'location') AS location,
        max(as_text) FILTER (name = 'device') AS device,
        max(as_text) FILTER (name = 'ip_address') AS ip_address,
        max(as_text) FILTER (name = 'login_method') AS login_method,
        max(as_text) FILTER (name = 'user_agent') AS user_agent,
        max(as_boolean) FILTER (name = 'success') AS success,
        max(as_text) FILTER (name = 'product_id') AS product_id,
        max(as_text) FILTER (name = 'category') AS category,
        max(as_text) FILTER (name = 'search_query') AS search_query,
        max(as_text) FILTER (name = 'referrer') AS referrer,
        max(as_int) FILTER (name = 'duration_seconds') AS duration_seconds,
        max(as_int) FILTER (name = 'quantity') AS quantity,
        max(as_double) FILTER (name = 'price') AS price,
        max(as_text) FILTER (name = 'cart_id') AS cart_id,
        max(as_boolean) FILTER (name = 'was_wishlist_item') AS was_wishlist_item,
        max(as_int) FILTER (name = 'total_items') AS total_items,
        max(as_double) FILTER (name = 'total_value') AS total_value,
        max(as_text) FILTER (name = 'payment_method_selected') AS payment_method_selected,
        max(as_text) FILTER (name = 'order_id') AS order_id,
        max(as_double) FILTER (name = 'amount') AS amount,
        max(as_text) FILTER (name = 'payment_method') AS payment_method,
        max(as_text) FILTER (name = 'transaction_id') AS transaction_id,
        max(as_text) FILTER (name = 'failure_reason') AS failure_reason,
        max(as_text) FILTER (name = 'app_version') AS app_version,
        max(as_text) FILTER (name = 'timestamp') AS time_text,
        max(sent) FILTER (name = 'shipping_address' AND kind = 'OBJECT') AS shipping_address
    FROM topic_messages LEFT JOIN message_members USING (msg_offset)
    GROUP BY msg_offset, published_at
),
timed AS (SELECT *, {event_time} AS "timestamp" FROM fields)
SELECT
    *,
    strftime("timestamp", '%Y-%m-%d') AS event_date,
    event_id IS NULL OR event_type IS NULL AS is_logged,
    NOT (is_logged OR user_id IS NULL OR "timestamp" IS NULL) AS is_valid
FROM timed
