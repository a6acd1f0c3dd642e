WITH events AS (
    SELECT *, min(order_date) OVER (PARTITION BY order_id) AS placed_at,
           placed_at + INTERVAL 27500 MILLISECOND AS deadline
    FROM {{timed_events}}
), fills AS (
    SELECT order_id, order_date, trade_price FROM events WHERE status = 'Filled' AND order_date <= deadline
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, id) = 1
)
SELECT order_id, placed_at, if(order_date IS NULL, 'timed_out', 'filled') AS outcome,
       coalesce(order_date, deadline) AS decided_at, trade_price AS traded_price
FROM (SELECT DISTINCT order_id, placed_at, deadline FROM events) LEFT JOIN fills USING (order_id)
