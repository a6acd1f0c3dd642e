SELECT id, order_id, subscriber_id, instrument, quantity, trade_price, status, order_date
FROM order_events WHERE id % 2 <> 0
