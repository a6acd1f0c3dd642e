WITH requests AS (
    SELECT *, CASE segment WHEN 1 THEN 'NSECM' WHEN 2 THEN 'NSEFO' END AS exchange,
           CASE WHEN regexp_full_match(args.expiry, '\d\d[A-Za-z]{3}\d{4}')
                THEN try_strptime(args.expiry, '%d%b%Y')::DATE END AS expiry
    FROM api_calls WHERE route IN ('equity_symbol', 'future_symbol', 'option_symbol', 'search_id')
), matches AS (
    SELECT call_id, m.* FROM requests r
    JOIN instrument_master m ON exchange = exchange_segment AND r.instrument_id = exchange_instrument_id
    WHERE route = 'search_id'
    UNION ALL
    SELECT call_id, m.* FROM requests r
    JOIN instrument_master m ON exchange = exchange_segment AND symbol = name AND r.args.series = series
    WHERE route = 'equity_symbol'
       OR route = 'future_symbol' AND expiry = contract_expiration::DATE
       OR route = 'option_symbol' AND expiry = contract_expiration::DATE AND r.args.strike = strike_price
          AND option_type = CASE r.args.option_type WHEN 'CE' THEN 3 WHEN 'PE' THEN 4 END
), best AS (
    SELECT * FROM matches WHERE exchange_instrument_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY
        exchange_instrument_id, updated_at DESC NULLS LAST, description DESC NULLS LAST, lotsize DESC NULLS LAST) = 1
)
SELECT call_id, route, exchange_instrument_id, description, lotsize FROM requests LEFT JOIN best USING (call_id)
