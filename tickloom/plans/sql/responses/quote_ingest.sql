WITH lists AS (
    SELECT call_id, called_at, json_extract_string(document, '$.result.listQuotes[*]') AS texts
    FROM {{good_calls}} WHERE route = 'quotes'
), entries AS (
    SELECT call_id, called_at, unnest(texts) AS text, generate_subscripts(texts, 1) - 1 AS quote_no FROM lists
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS quote FROM entries
)
SELECT call_id, quote_no::INT AS quote_no, called_at AS ts,
       try_cast(json_extract(quote, '$.MessageCode')::VARCHAR AS INT) AS message_code,
       try_cast(json_extract_string(quote, '$.ExchangeSegment') AS INT) AS segment,
       try_cast(json_extract_string(quote, '$.ExchangeInstrumentID') AS BIGINT) AS instrument_id,
       json_extract_string(quote, '$.IndexName') AS index_name,
       try_cast(CASE message_code WHEN 1501 THEN json_extract(quote, '$.LastTradedPrice')::VARCHAR
                                  WHEN 1504 THEN json_extract(quote, '$.IndexValue')::VARCHAR
                END AS DECIMAL(12, 2)) AS price
FROM parsed
WHERE price IS NOT NULL
