-- Each entered leg with every bar of its contract, from the entry bar through the end of the run.
SELECT l.*, datetime, high, low, close
FROM {{entered_legs}} l
JOIN {{usable_fo_bars}} ON name = contract AND datetime::DATE = trade_date AND datetime BETWEEN entry_ts AND end_ts
