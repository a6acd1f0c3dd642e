-- The short straddle per index and day, for four entry times and five stops.
WITH bars AS {{usable_fo_bars}},
opened AS (
    SELECT underlying, entry_time, datetime::DATE AS trade_date, datetime AS entry_ts, strike, lot_size
    FROM {{atm_strike}} JOIN watchlist ON name = underlying
    JOIN (SELECT unnest(['10:00:00', '11:00:00', '12:00:00', '13:00:00']) AS entry_time)
        ON datetime::TIME BETWEEN entry_time::TIME AND TIME '14:55:00'
    WHERE lot_size > 0
    QUALIFY row_number() OVER (PARTITION BY underlying, entry_time, trade_date ORDER BY datetime) = 1
), sold AS (
    SELECT o.*, l.expiry, option_type, contract, close AS entry, unnest([10, 20, 30, 40, 50]) AS stop_pct
    FROM opened o ASOF JOIN {{listed_expiries}} l ON l.underlying = o.underlying AND trade_date <= l.expiry
    JOIN {{option_contracts}} c ON c.underlying = o.underlying AND c.expiry = l.expiry AND c.strike = o.strike
    JOIN bars ON name = contract AND datetime = entry_ts
), closed AS (
    SELECT s.*, coalesce(bool_or(high >= stop) FILTER (datetime > entry_ts), false) AS stopped,
           arg_max(close, datetime) AS last_close
    FROM (SELECT *, round(entry * (100 + stop_pct) * 0.01, 2) AS stop FROM sold) s
    JOIN bars ON name = contract AND datetime::DATE = trade_date AND datetime >= entry_ts
        AND datetime::TIME <= TIME '14:55:00'
    GROUP BY ALL
), legs AS (
    SELECT *, if(stopped, stop, last_close)::DECIMAL(12, 2) AS exit FROM closed
)
SELECT entry_time, stop_pct, underlying, trade_date, c.entry_ts, c.strike, c.expiry, c.entry AS ce_entry,
       c.exit AS ce_exit,
       p.entry AS pe_entry, p.exit AS pe_exit, c.stopped::INT + p.stopped::INT AS legs_stopped,
       ((c.entry + p.entry - c.exit - p.exit) * c.lot_size)::DECIMAL(18, 2) AS pnl
FROM legs c JOIN legs p USING (entry_time, stop_pct, underlying, trade_date)
WHERE c.option_type = 'CE' AND p.option_type = 'PE'
