WITH verdicts AS (
    SELECT
        event_date,
        event_type NOT IN (
            'login', 'product_view', 'add_to_cart', 'checkout', 'payment_success', 'payment_failure'
        ) AS unknown_type,
        device NOT IN ('desktop', 'mobile', 'tablet') AS unknown_device,
        category NOT IN ('electronics', 'clothing', 'books', 'home') AS unknown_category,
        NOT regexp_full_match(product_id, 'P[0-9]{4}') AS bad_product_id,
        quantity NOT BETWEEN 1 AND 5 AS bad_quantity,
        price <= 0 OR NOT isfinite(price) AS bad_price,
        amount <= 0 OR NOT isfinite(amount) AS bad_amount,
        event_id = '' AS empty_event_id
    FROM landed
)
SELECT
    event_date,
    rule_name,
    count(*) FILTER (is_broken) AS violation_count,
    violation_count / count(*) AS share
FROM verdicts UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (event_date))))
GROUP BY event_date, rule_name
HAVING violation_count > 0
