SELECT 'ltp_fo' AS route, description AS symbol, exchange_instrument_id FROM instrument_master
WHERE exchange_segment = 'NSEFO'
UNION
SELECT 'ltp_eq', name, exchange_instrument_id FROM instrument_master
WHERE exchange_segment = 'NSECM' AND series IN ('EQ', 'BE')
