-- The legs of the runs that can be traded, with all their settings.
WITH legs AS (
    SELECT o.* EXCLUDE (legs), expiry, unnest(legs, max_depth := 2), generate_subscripts(legs, 1)::INT AS leg_no
    FROM {{opened_runs}} o ASOF JOIN {{listed_expiries}} l ON l.underlying = o.underlying AND trade_date <= expiry
)
SELECT l.*, lots::BIGINT * lot_size AS units, CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS sign, contract,
       close AS entry_price
FROM legs l
LEFT JOIN {{option_contracts}} USING (underlying, expiry, strike, option_type)
LEFT JOIN {{usable_fo_bars}} ON name = contract AND datetime = entry_ts
QUALIFY bool_and(coalesce(close IS NOT NULL AND units > 0 AND sign IS NOT NULL AND stop_pct + stop_points IS NULL,
false))
    OVER (PARTITION BY config_id, trade_date, entry_time)
