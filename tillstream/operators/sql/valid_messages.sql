-- The messages that land, with the values that reports may sum.
SELECT
    *,
    if(isfinite(amount), amount, 0) AS counted_amount,
    if(event_type = 'add_to_cart', coalesce(quantity, 0), 0) AS added_units,
    added_units * if(isfinite(price), price, 0) AS added_value
FROM parsed_messages
WHERE is_valid
