-- The runs that find an index bar, with its time, its close and the strike at the money.
SELECT r.*, datetime AS entry_ts, close AS spot,
       CASE WHEN step > 0 THEN round_even(close / step, 0)::BIGINT * step END AS strike
FROM {{run_intervals}} r
JOIN {{usable_equity_bars}} ON name = spot_name AND datetime::DATE = trade_date AND datetime BETWEEN start_ts AND end_ts
QUALIFY row_number() OVER (PARTITION BY config_id, trade_date, entry_time ORDER BY datetime) = 1
