-- A select list: the columns of the event table, in order.
event_id, event_type, user_id, product_id, session_id, location, device, "timestamp", event_date,
ip_address, category, quantity, price, order_id, amount
