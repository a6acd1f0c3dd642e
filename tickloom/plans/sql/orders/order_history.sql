SELECT order_id, (row_number() OVER trail)::INT AS step_no, event_id, order_date, status, cum_qty,
       lag(status) OVER trail AS previous_status,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER trail)) // 1000 AS previous_ms
FROM (SELECT order_id, order_date, status, cum_qty, min(id) AS event_id FROM {{timed_events}} GROUP BY ALL)
WINDOW trail AS (PARTITION BY order_id ORDER BY order_date, event_id)
