SELECT exchange_segment, exchange_instrument_id, name, description, series, underlying_index_name,
       contract_expiration, strike_price, CASE option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END AS option_type
FROM instrument_master
JOIN (SELECT name, unnest(generate_series(low, high, step)) AS strike FROM watchlist WHERE kind = 'index' AND step > 0)
    USING (name)
WHERE series = 'OPTIDX' AND strike_price = strike
