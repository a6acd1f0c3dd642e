SELECT config_id, trade_date, entry_time, expiry, profit, hits, max_profit, max_loss, gap_points, gap_pct, breakout,
       vol_entry, vol_exit, spot_entry, spot_exit, spot_change
FROM (SELECT config_id, trade_date, entry_time, trunc(sum(pnl))::BIGINT AS profit,
             (count(*) FILTER (reason <> 'time'))::INT AS hits
      FROM {{leg_exits}} GROUP BY ALL)
JOIN (SELECT DISTINCT config_id, trade_date, entry_time, expiry, spot_name AS name FROM {{entered_legs}})
    USING (config_id, trade_date, entry_time)
JOIN {{intraday_excursion}} USING (config_id, trade_date, entry_time)
JOIN {{session_move}} USING (config_id, trade_date, entry_time)
LEFT JOIN {{opening_gap}} USING (name, trade_date)
