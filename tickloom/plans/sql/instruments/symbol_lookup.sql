SELECT route, symbol, coalesce(min(exchange_instrument_id), -1) AS instrument_id,
       count(DISTINCT exchange_instrument_id) AS candidates, count(DISTINCT call_id) AS requests
FROM api_calls LEFT JOIN {{symbol_candidates}} USING (route, symbol)
WHERE route IN ('ltp_fo', 'ltp_eq') AND NOT regexp_full_match(symbol, '[0-9]+')
GROUP BY route, symbol
