WITH asked AS (
    SELECT call_id, c.args.seconds AS length, ts::DATE + TIME '09:15:00' AS session_open, t.*
    FROM api_calls c JOIN {{priced_ticks}} t USING (segment, instrument_id)
    WHERE route = 'ohlc' AND c.args.seconds > 0 AND ts >= c.args.start_time AND ts < c.args.end_time
)
SELECT call_id, session_open + to_seconds(floor(epoch(ts - session_open) / length) * length) AS bar_start,
       arg_min(price, tick_no) AS open, max(price) AS high, min(price) AS low, arg_max(price, tick_no) AS close,
       coalesce(sum(quantity), 0)::BIGINT AS volume
FROM asked
GROUP BY ALL
