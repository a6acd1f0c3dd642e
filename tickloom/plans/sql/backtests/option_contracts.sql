SELECT name AS underlying, contract_expiration::DATE AS expiry, strike_price AS strike,
       CASE option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END AS option_type, min(description) AS contract
FROM instrument_master WHERE series = 'OPTIDX'
GROUP BY 1, 2, 3, 4
