WITH running AS (
    SELECT config_id, trade_date, (sum(pnl_whole) OVER (PARTITION BY config_id ORDER BY trade_date))::BIGINT AS cum_pnl
    FROM {{daily_pnl}}
), fallen AS (
    SELECT *, greatest(0, max(cum_pnl) OVER (PARTITION BY config_id ORDER BY trade_date)) AS peak,
           cum_pnl - peak AS drawdown
    FROM running
)
SELECT *, min(drawdown) OVER whole AS max_drawdown,
       arg_max(cum_pnl, trade_date) OVER whole / nullif(abs(max_drawdown), 0) AS return_to_drawdown
FROM fallen
WINDOW whole AS (PARTITION BY config_id)
