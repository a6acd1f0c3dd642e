SELECT underlying, strike,
       count(DISTINCT exchange_instrument_id) FILTER (option_type = 3) AS calls,
       count(DISTINCT exchange_instrument_id) FILTER (option_type = 4) AS puts
FROM {{strike_grids}}
LEFT JOIN instrument_master
    ON name = underlying AND strike_price = strike AND series = 'OPTIDX' AND updated_at::DATE = DATE '2021-07-15'
    AND contract_expiration BETWEEN TIMESTAMP '2021-07-15' AND TIMESTAMP '2021-09-01'
WHERE NOT any_year
GROUP BY ALL
