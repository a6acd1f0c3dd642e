WITH judged AS (
    SELECT config_id, trade_date, entry_time, datetime AS exit_ts,
           CASE WHEN datetime > entry_ts AND mark <= stop_loss THEN 'stop'
                WHEN datetime > entry_ts AND mark >= target THEN 'target'
                WHEN datetime = max(datetime) OVER (PARTITION BY config_id, trade_date, entry_time) THEN 'none'
           END AS reason, mark AS pnl
    FROM {{run_marks}} JOIN strategy_params ON id = config_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY config_id, trade_date, entry_time ORDER BY exit_ts) = 1
