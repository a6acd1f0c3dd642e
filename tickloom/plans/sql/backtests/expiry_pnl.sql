SELECT config_id, expiry, count(*) AS days, sum(pnl_whole)::BIGINT AS pnl, count(*) OVER whole AS expiries,
       trunc(avg(sum(pnl_whole)) OVER whole)::BIGINT AS avg_expiry_pnl
FROM {{daily_pnl}} JOIN (SELECT DISTINCT config_id, trade_date, expiry FROM {{entered_legs}})
    USING (config_id, trade_date)
GROUP BY config_id, expiry
WINDOW whole AS (PARTITION BY config_id)
