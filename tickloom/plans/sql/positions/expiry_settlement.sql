WITH terms AS (
    SELECT exchange_instrument_id AS instrument_id, name AS underlying, contract_expiration::DATE AS expiry,
           instrument_type, strike_price, option_type
    FROM instrument_master
    WHERE exchange_segment = 'NSEFO' AND name IS NOT NULL AND contract_expiration IS NOT NULL
      AND (instrument_type = 1 OR strike_price IS NOT NULL AND option_type IN (3, 4))
    QUALIFY row_number() OVER (
        PARTITION BY exchange_instrument_id
        ORDER BY updated_at DESC NULLS LAST, name DESC, contract_expiration DESC, instrument_type DESC NULLS LAST,
                 strike_price DESC NULLS LAST, option_type DESC NULLS LAST) = 1
), open_positions AS (
    SELECT account_id, product_type, terms.*, sum(sign * quantity)::BIGINT AS net_qty
    FROM {{complete_fills}} JOIN terms USING (instrument_id)
    WHERE exchange = 'NSEFO' AND entry_date::DATE <= terms.expiry AND terms.expiry <= DATE '2021-07-15'
    GROUP BY ALL HAVING net_qty <> 0
), closes AS (
    SELECT name, datetime::DATE AS day, arg_max(close, datetime) AS level FROM {{usable_equity_bars}} GROUP BY ALL
)
SELECT account_id, instrument_id, product_type, underlying, expiry, net_qty, level,
       (CASE WHEN level IS NULL OR instrument_type = 1 THEN level
             WHEN option_type = 3 THEN greatest(level - strike_price, 0)
             ELSE greatest(strike_price - level, 0) END)::DECIMAL(12, 2) AS settle_price,
       (net_qty * settle_price)::DECIMAL(18, 2) AS cash
FROM open_positions
LEFT JOIN watchlist w ON w.name = underlying
LEFT JOIN closes c ON c.name = coalesce(spot_name, underlying) AND day = expiry
