SELECT config_id, trade_date, count(DISTINCT entry_time)::INT AS runs, count(*)::INT AS legs,
       (count(*) FILTER (reason = 'stop'))::INT AS stops, (count(*) FILTER (reason <> 'time'))::INT AS hits,
       sum(e.pnl)::DECIMAL(18, 2) AS pnl, trunc(sum(e.pnl))::BIGINT AS pnl_whole
FROM {{leg_exits}} e
GROUP BY ALL
