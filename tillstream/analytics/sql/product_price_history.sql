WITH observations AS (
    SELECT product_id, "timestamp", min(price) AS price
    FROM landed
    WHERE event_type = 'add_to_cart' AND product_id <> '' AND isfinite(price) AND price > 0
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY product_id, price ORDER BY "timestamp") AS run
    FROM observations
)
SELECT
    product_id,
    min("timestamp") AS valid_from,
    lead(min("timestamp")) OVER (PARTITION BY product_id ORDER BY min("timestamp")) AS valid_to,
    price,
    count(*) AS observation_count
FROM numbered
GROUP BY product_id, price, run
