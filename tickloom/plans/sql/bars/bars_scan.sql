SELECT instrument_type, instrument_name, datetime, underlying, expiry, open, high, low, close, volume, oi
FROM {{unified_bars}}
WHERE instrument_type IN (1, 2) AND datetime >= TIMESTAMP '2021-06-25' AND datetime < TIMESTAMP '2021-07-02'
  AND instrument_name IN (SELECT rtrim(instrument, ' ') FROM positions)
