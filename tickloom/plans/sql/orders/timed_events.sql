SELECT * REPLACE (rtrim(instrument, ' ') AS instrument, rtrim(status, ' ') AS status, rtrim(side, ' ') AS side,
                  rtrim(order_type, ' ') AS order_type)
FROM order_events
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
