WITH requests AS (
    SELECT call_id, called_at, c.args.ltp AS fallback, CASE route WHEN 'ltp_eq' THEN 1 ELSE 2 END AS segment,
           CASE WHEN regexp_full_match(symbol, '[0-9]{1,18}') THEN symbol::BIGINT
               ELSE coalesce(id, -1) END AS instrument_id
    FROM api_calls c
    LEFT JOIN (SELECT route, symbol, min(exchange_instrument_id) AS id FROM {{symbol_candidates}} GROUP BY ALL)
        USING (route, symbol)
    WHERE route IN ('ltp_eq', 'ltp_fo')
)
SELECT call_id, r.segment, r.instrument_id, coalesce(price, fallback) AS ltp, ts AS price_ts
FROM requests r
ASOF LEFT JOIN {{instant_prices}} t ON r.segment = t.segment AND r.instrument_id = t.instrument_id AND called_at >= ts
