-- The bars in all_leg_bars through each leg's exit, with its price and worth at each. Only the exit has a reason.
WITH levels AS (
    SELECT config_id, trade_date, entry_time, leg_no, contract, sign, units, entry_ts, entry_price, move_stop_to_cost,
           datetime, high, low, close, entry_price::DECIMAL(20, 2) * 0.01 AS one_percent,
           round(entry_price - sign * coalesce(stop_points, stop_pct * one_percent), 2) AS own_stop,
           round(entry_price + sign * target_pct * one_percent, 2) AS aim
    FROM all_leg_bars
), aimed AS (
    SELECT *, datetime > entry_ts AND if(sign = 1, low <= own_stop, high >= own_stop) AS at_own_stop,
           min(datetime) FILTER (datetime > entry_ts AND if(sign = 1, high >= aim, low <= aim))
               OVER (PARTITION BY config_id, trade_date, entry_time, leg_no) AS first_target
    FROM levels
), moved AS (
    SELECT *, min(datetime) FILTER (at_own_stop AND datetime <= coalesce(first_target, datetime))
                  OVER (PARTITION BY config_id, trade_date, entry_time) AS first_stop,
           CASE WHEN move_stop_to_cost AND datetime > first_stop THEN entry_price ELSE own_stop END AS stop
    FROM aimed
), judged AS (
    SELECT *, CASE WHEN datetime > entry_ts AND if(sign = 1, low <= stop, high >= stop) THEN 'stop'
                   WHEN datetime = first_target THEN 'target'
                   WHEN datetime = max(datetime) OVER leg THEN 'time' END AS reason
    FROM moved
    WINDOW leg AS (PARTITION BY config_id, trade_date, entry_time, leg_no)
)
SELECT *, (CASE reason WHEN 'stop' THEN stop WHEN 'target' THEN aim ELSE close END)::DECIMAL(12, 2) AS price,
       (sign * (price - entry_price) * units)::DECIMAL(18, 2) AS worth
FROM judged
WINDOW leg AS (PARTITION BY config_id, trade_date, entry_time, leg_no)
QUALIFY datetime <= min(datetime) FILTER (reason IS NOT NULL) OVER leg
