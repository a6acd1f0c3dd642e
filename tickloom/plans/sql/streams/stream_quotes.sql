WITH latest AS (
    SELECT * FROM {{good_calls}} WHERE route IN ('subscribe', 'unsubscribe')
    QUALIFY row_number() OVER (PARTITION BY segment, instrument_id ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT call_id, quote_no, ts, segment, instrument_id, price
FROM {{quote_ingest}} SEMI JOIN (SELECT * FROM latest WHERE route = 'subscribe') USING (segment, instrument_id)
WHERE message_code = 1501
