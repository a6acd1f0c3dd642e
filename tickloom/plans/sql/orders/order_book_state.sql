SELECT order_id, subscriber_id, instrument, side, quantity, cum_qty, trade_price, status,
       min(order_date) OVER (PARTITION BY order_id) AS placed_at, order_date AS last_update,
       status IS NULL OR status NOT IN ('Filled', 'Cancelled', 'Rejected') AS is_open
FROM {{timed_events}}
WHERE order_date <= TIMESTAMP '2021-07-15 13:00:00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, id DESC) = 1
