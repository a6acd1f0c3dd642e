SELECT id AS event_id, order_date::DATE AS trade_date, order_id, subscriber_id, instrument, side, order_date, status,
       cum_qty - coalesce(max(cum_qty) OVER (PARTITION BY order_id ORDER BY order_date, cum_qty, id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fill_qty,
       cum_qty, trade_price AS average_price
FROM {{timed_events}}
WHERE status IN ('Filled', 'PartiallyFilled') AND cum_qty IS NOT NULL
QUALIFY fill_qty > 0
