WITH indices AS (
    SELECT * FROM watchlist WHERE kind = 'index' QUALIFY row_number() OVER (PARTITION BY spot_name ORDER BY name) = 1
), picked AS (
    SELECT call_id, quote_no, name AS underlying, price AS spot,
           CASE WHEN step > 0 THEN round_even(price / step, 0)::BIGINT * step END AS strike,
           (SELECT min(l.expiry) FROM {{listed_expiries}} l WHERE l.underlying = i.name AND l.expiry >= ts::DATE)
               AS expiry
    FROM {{quote_ingest}} LEFT JOIN indices i ON spot_name = index_name
    WHERE message_code = 1504
)
SELECT p.*, coalesce(min(exchange_instrument_id) FILTER (option_type = 3), -1) AS ce_id,
       coalesce(min(exchange_instrument_id) FILTER (option_type = 4), -1) AS pe_id
FROM picked p
LEFT JOIN instrument_master
    ON series = 'OPTIDX' AND name = underlying AND contract_expiration::DATE = expiry AND strike_price = strike
GROUP BY ALL
