SELECT name, date_trunc('hour', datetime - INTERVAL 15 MINUTE) + INTERVAL 15 MINUTE AS bar_start,
       arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low, arg_max(close, datetime) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, arg_max(oi, datetime) AS oi, count(*) AS bars
FROM {{usable_fo_bars}}
GROUP BY ALL
