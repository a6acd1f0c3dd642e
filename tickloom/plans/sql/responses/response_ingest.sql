WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_calls
), opened AS (
    SELECT *, json_extract_string(document, '$.type') AS kind,
           json_extract_string(document, '$.description') AS said
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN status_code IS NULL THEN 'no_response'
        WHEN content_type IS NULL OR NOT contains(content_type, 'json') THEN 'wrong_content_type'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN status_code = 400 AND kind = 'error' AND said = 'Invalid Token' THEN 'bad_token'
        WHEN status_code = 400 AND kind = 'error' AND said = 'Bad Request' THEN 'bad_request'
        WHEN kind = 'error' THEN 'other_error'
        ELSE 'ok' END AS outcome
    FROM opened
)
SELECT call_id, route, outcome,
       CASE WHEN outcome NOT IN ('no_response', 'wrong_content_type', 'bad_json') THEN said END AS description,
       CASE WHEN outcome = 'bad_request' THEN json_extract_string(document, '$.result.errors') END AS errors,
       outcome = 'ok' AND coalesce(json_type(document, '$.result'), 'NULL') <> 'NULL' AS has_result,
       CASE WHEN has_result THEN json_extract(document, '$.result')::VARCHAR END AS result
FROM judged
