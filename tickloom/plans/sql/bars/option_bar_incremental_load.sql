WITH latest AS (
    SELECT * FROM {{master_by_recency}} QUALIFY recency = min(recency) OVER (PARTITION BY description)
)
SELECT datetime, b.name, datetime::DATE AS date, strftime(datetime, '%H:%M:%S') AS time,
       CASE WHEN recency IS NOT NULL THEN m.name
            ELSE nullif(regexp_extract(b.name, '^(BANK)?NIFTY'), '') END AS underlying,
       CASE WHEN recency IS NOT NULL THEN CASE m.option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END
            WHEN contains(b.name, 'CE') THEN 'CE' WHEN contains(b.name, 'PE') THEN 'PE' END AS option_type,
       contract_expiration::DATE AS expiry,
       CASE WHEN recency IS NOT NULL THEN trunc(strike_price)::BIGINT
            ELSE try_cast(regexp_extract(regexp_replace(b.name[-7:][:5], '[A-Za-z]', '', 'g'), '^\d+$') AS BIGINT)
       END AS strike,
       open, high, low, close, volume, oi
FROM {{storable_bars}} b LEFT JOIN latest m ON m.description = b.name
WHERE b.instrument_type = 2
