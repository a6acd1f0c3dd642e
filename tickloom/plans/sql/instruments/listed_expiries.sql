SELECT DISTINCT name AS underlying, contract_expiration::DATE AS expiry
FROM instrument_master
WHERE series = 'OPTIDX' AND name IS NOT NULL
