WITH latest AS (
    SELECT * FROM {{good_calls}}
    WHERE route IN ('balance', 'profile') AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, route ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT account_id,
       json_extract_string(p.document, '$.result.ClientName') AS client_name,
       CASE WHEN json_type(p.document, '$.result.Segments') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(p.document, '$.result.Segments[*]'), ','), '')
       END AS segments,
       b.called_at AS balance_at,
       try_cast(replace(json_extract_string(b.document, '$.result.CashAvailable'), ',', '') AS DECIMAL(18, 2))
           AS cash_available,
       try_cast(replace(json_extract_string(b.document, '$.result.MarginUsed'), ',', '') AS DECIMAL(18, 2))
           AS margin_used
FROM (SELECT * FROM latest WHERE route = 'profile') p
FULL JOIN (SELECT * FROM latest WHERE route = 'balance') b USING (account_id)
