-- The lines of master dumps that have an instrument id, with all 18 fields typed.
WITH pages AS (
    SELECT call_id, called_at, segment, string_split(json_extract_string(document, '$.result'), chr(10)) AS lines
    FROM {{good_calls}} WHERE route = 'master' AND json_type(document, '$.result') = 'VARCHAR'
), lines AS (
    SELECT call_id, called_at, segment, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM pages
), split AS (
    SELECT *, list_transform(string_split(line, '|'),
                             lambda text: nullif(regexp_replace(text, '^\s+|\s+$', '', 'g'), '')) AS f,
           list_transform(f, lambda text: CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN text END) AS whole
    FROM lines
)
SELECT call_id, called_at, segment, line_no, len(f) AS fields, called_at::DATE AS snapshot_date,
       f[1] AS exchange_segment, try_cast(whole[2] AS BIGINT) AS exchange_instrument_id,
       try_cast(whole[3] AS INT) AS instrument_type, f[4] AS name, f[5] AS description, f[6] AS series,
       f[7] AS name_with_series, try_cast(whole[8] AS BIGINT) AS instrument_id,
       try_cast(f[9] AS DECIMAL(12, 2)) AS price_band_high, try_cast(f[10] AS DECIMAL(12, 2)) AS price_band_low,
       try_cast(whole[11] AS INT) AS freeze_qty, try_cast(f[12] AS DECIMAL(8, 4)) AS ticksize,
       try_cast(whole[13] AS INT) AS lotsize, try_cast(whole[14] AS BIGINT) AS underlying_instrument_id,
       f[15] AS underlying_index_name, try_cast(f[16] AS TIMESTAMP) AS contract_expiration,
       try_cast(f[17] AS DECIMAL(12, 2)) AS strike_price, try_cast(whole[18] AS INT) AS option_type
FROM split
WHERE exchange_instrument_id IS NOT NULL
