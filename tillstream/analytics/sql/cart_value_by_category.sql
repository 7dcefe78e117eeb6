WITH shown AS (
    SELECT product_id, "timestamp", min(category) AS category
    FROM landed
    WHERE event_type = 'product_view' AND product_id <> '' AND category <> ''
    GROUP BY ALL
)
SELECT
    addition."timestamp"::DATE AS day,
    shown.category,
    count(*) AS cart_add_count,
    sum(coalesce(quantity, 0))::BIGINT AS units,
    sum(coalesce(quantity, 0) * if(isfinite(price), price, 0)) AS cart_value
FROM (SELECT DISTINCT * FROM landed WHERE event_type = 'add_to_cart') AS addition
ASOF LEFT JOIN shown
    ON addition.product_id = shown.product_id AND addition."timestamp" >= shown."timestamp"
GROUP BY ALL
