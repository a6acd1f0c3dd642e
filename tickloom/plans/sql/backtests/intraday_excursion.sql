SELECT config_id, trade_date, entry_time,
       max(mark) AS max_profit, first(datetime ORDER BY mark DESC, datetime) AS max_profit_ts,
       min(mark) AS max_loss, first(datetime ORDER BY mark, datetime) AS max_loss_ts
FROM {{run_marks}}
GROUP BY ALL
