-- The run results table, apart from its posting time.
SELECT subscriber_id, run_counter, count(*) AS fills,
       coalesce(sum(value) FILTER (sign = 1), 0)::DECIMAL(18, 2) AS buy_value,
       coalesce(sum(value) FILTER (sign = -1), 0)::DECIMAL(18, 2) AS sell_value,
       sum(-sign * value)::DECIMAL(18, 2) AS pnl
FROM {{booked_rows}}
JOIN (SELECT order_id, min(subscriber_id) AS subscriber_id FROM order_events GROUP BY ALL) USING (order_id)
WHERE sign IS NOT NULL AND value IS NOT NULL AND run_counter IS NOT NULL AND subscriber_id IS NOT NULL
GROUP BY ALL
