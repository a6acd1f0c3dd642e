SELECT segment, instrument_id, date_trunc('minute', ts) AS bar_start,
       arg_min(price, tick_no) AS open, max(price) AS high, min(price) AS low, arg_max(price, tick_no) AS close,
       coalesce(sum(quantity), 0)::BIGINT AS volume, count(*) AS tick_count
FROM {{priced_ticks}}
WHERE received_at <= date_trunc('minute', ts) + INTERVAL 180 SECOND
GROUP BY ALL
