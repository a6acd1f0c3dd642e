WITH today AS (
    SELECT *, contract_expiration::DATE AS expiry FROM instrument_master
    WHERE updated_at::DATE = DATE '2021-07-15' AND exchange_segment IS NOT NULL
), contracts AS (
    SELECT * FROM today WHERE series IS NOT NULL AND name IS NOT NULL AND expiry IS NOT NULL
)
SELECT 'series' AS facet, exchange_segment, NULL::VARCHAR AS series, NULL::VARCHAR AS name, NULL::DATE AS expiry,
       today.series AS facet_value
FROM today WHERE today.series IS NOT NULL
UNION SELECT 'index', exchange_segment, NULL, NULL, NULL,
underlying_index_name FROM today WHERE underlying_index_name <> ''
UNION SELECT 'expiry', exchange_segment, series, name, NULL, strftime(expiry, '%d%b%Y') FROM contracts
UNION SELECT 'option_type', exchange_segment, series, name, expiry, CASE option_type WHEN 3 THEN 'CE' ELSE 'PE' END
FROM contracts WHERE option_type IN (3, 4)
