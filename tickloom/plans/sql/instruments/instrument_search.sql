SELECT term, exchange_segment, exchange_instrument_id, min(description) AS description
FROM (SELECT DISTINCT upper(trim(symbol, ' ')) AS term FROM api_calls WHERE route = 'search_text')
JOIN instrument_master ON contains(upper(name), term) OR contains(upper(description), term)
WHERE term <> '' AND updated_at::DATE = DATE '2021-07-15'
  AND exchange_segment IS NOT NULL AND exchange_instrument_id IS NOT NULL
GROUP BY term, exchange_segment, exchange_instrument_id
