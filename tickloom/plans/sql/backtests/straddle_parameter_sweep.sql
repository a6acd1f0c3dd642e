SELECT underlying, entry_time, stop_pct, count(*) AS days, count(*) FILTER (d.pnl > 0) AS win_days,
       sum(legs_stopped)::BIGINT AS legs_stopped, sum(d.pnl)::DECIMAL(18, 2) AS pnl, min(d.pnl) AS worst_day,
       (rank() OVER (PARTITION BY underlying ORDER BY sum(d.pnl) DESC))::INT AS pnl_rank
FROM {{straddle_days}} d
GROUP BY underlying, entry_time, stop_pct
