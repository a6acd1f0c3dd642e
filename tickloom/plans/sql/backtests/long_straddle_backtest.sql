-- The money exit of one made-to-measure parameter set per index, which stands in for the stored sets.
WITH strategy_params AS (
    SELECT name AS id, name AS underlying, ['09:45:00'] AS start_time, '15:05:00' AS end_time, 3000 AS target,
           -1500 AS stop_loss, NULL::DATE AS from_date, NULL::DATE AS to_date, false AS move_stop_to_cost,
           list_transform(['CE', 'PE'], lambda type: {
               side: 'BUY', option_type: type, lots: 1,
               stop_pct: NULL::DECIMAL(12, 2), stop_points: NULL::DECIMAL(12, 2), target_pct: NULL::DECIMAL(12, 2)
           }) AS legs
    FROM watchlist WHERE kind = 'index'
)
SELECT config_id AS underlying, trade_date, exit_ts, reason, pnl FROM {{strategy_exit}}
