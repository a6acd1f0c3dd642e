-- The bar store, apart from its load time.
WITH latest AS (
    SELECT *, CASE WHEN instrument_type = 8 THEN name ELSE description END AS bar_name FROM {{master_by_recency}}
    QUALIFY recency = min(recency) OVER (PARTITION BY instrument_type, bar_name)
)
SELECT datetime, b.name AS instrument_name, m.name AS underlying, b.instrument_type, series,
       contract_expiration::DATE AS expiry, trunc(strike_price)::BIGINT AS strike_price,
       CASE option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END AS option_type,
       open, high, low, close, volume, oi, strftime(datetime, '%Y-%m') AS trade_month
FROM {{storable_bars}} b LEFT JOIN latest m ON m.instrument_type = b.instrument_type AND bar_name = b.name
