SELECT call_id, json_extract(document, '$.result.AppOrderID')::BIGINT AS order_id
FROM {{good_calls}}
WHERE route = 'place_order' AND json_type(document, '$.result.AppOrderID') IN ('BIGINT', 'UBIGINT')
