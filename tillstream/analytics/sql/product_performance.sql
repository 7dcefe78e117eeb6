WITH events AS (
    SELECT DISTINCT *, event_type = 'product_view' AS is_view
    FROM landed
    WHERE event_type IN ('product_view', 'add_to_cart') AND product_id <> ''
),
usual AS (
    SELECT product_id, category
    FROM events
    WHERE is_view AND category <> ''
    GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
)
SELECT
    product_id,
    usual.category,
    count(*) FILTER (is_view) AS view_count,
    count(DISTINCT user_id) FILTER (is_view) AS viewer_count,
    count(*) FILTER (NOT is_view) AS cart_add_count,
    coalesce(sum(quantity) FILTER (NOT is_view), 0)::BIGINT AS units,
    cart_add_count / nullif(view_count, 0) AS cart_rate
FROM events LEFT JOIN usual USING (product_id)
GROUP BY product_id, usual.category
