WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (
        SELECT DISTINCT session_id, product_id
        FROM landed
        WHERE event_type = 'add_to_cart' AND session_id <> '' AND product_id <> ''
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS basket_count,
    count(*) / a.support AS confidence,
    confidence / (b.support / (SELECT count(DISTINCT session_id) FROM contents)) AS lift
FROM contents AS a JOIN contents AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 2
