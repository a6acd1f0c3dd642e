-- Calls whose response is a JSON object that does not report an error.
SELECT *
FROM (
    SELECT *, CASE WHEN contains(content_type, 'json') AND json_valid(body) THEN body::JSON END AS document
    FROM api_calls
)
WHERE json_type(document) = 'OBJECT' AND json_extract_string(document, '$.type') IS DISTINCT FROM 'error'
