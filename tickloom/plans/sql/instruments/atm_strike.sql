SELECT w.name AS underlying, datetime, close AS spot,
       CASE WHEN step > 0 THEN round_even(close / step, 0)::BIGINT * step END AS strike
FROM watchlist w JOIN {{usable_equity_bars}} b ON b.name = w.spot_name
WHERE kind = 'index'
