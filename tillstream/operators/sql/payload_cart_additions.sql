SELECT
    msg_offset, event_id, user_id, session_id, location, device, "timestamp",
    product_id, quantity, price, cart_id, was_wishlist_item
FROM valid_messages
WHERE event_type = 'add_to_cart'
