SELECT DISTINCT exchange_segment, instrument_type, exchange_instrument_id, name, description, series,
       underlying_index_name, contract_expiration, strike_price, option_type
FROM instrument_master
WHERE (updated_at::DATE = DATE '2021-07-15' AND series IN ('OPTIDX', 'FUTIDX', 'FUTSTK') AND name <> 'FINNIFTY'
       AND contract_expiration BETWEEN TIMESTAMP '2021-07-15' AND TIMESTAMP '2021-09-01'
       AND (instrument_type = 1
            OR instrument_type = 2 AND strike_price IN (SELECT strike FROM {{strike_grids}} WHERE any_year)))
   OR (instrument_type = 8 AND series IN ('EQ', 'BE') AND name IN (SELECT name FROM watchlist WHERE kind = 'equity'))
