WITH orders AS (
    SELECT broker_id, order_type,
           (epoch_us(min(order_date) FILTER (status = 'Filled') OVER (PARTITION BY order_id)) - epoch_us(order_date))
               // 1000 AS latency
    FROM {{timed_events}}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, id) = 1
)
SELECT broker_id, order_type, list(latency ORDER BY latency) AS latencies
FROM orders WHERE broker_id IS NOT NULL AND order_type IS NOT NULL AND latency IS NOT NULL
GROUP BY ALL
