WITH books AS (
    SELECT call_id, called_at, json_extract(document, '$.result[*]') AS entries
    FROM {{good_calls}} WHERE route = 'order_book'
), latest AS (
    SELECT try_cast(json_extract(entry, '$.AppOrderID')::VARCHAR AS BIGINT) AS order_id,
           json_extract_string(entry, '$.OrderStatus') AS status,
           try_cast(replace(json_extract_string(entry, '$.OrderAverageTradedPrice'), ',', '') AS DECIMAL(12, 2))
               AS price,
           try_cast(left(json_extract_string(entry, '$.LastUpdateDateTime'), 19) AS TIMESTAMP) AS updated
    FROM (SELECT call_id, called_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM books)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY called_at DESC, call_id DESC, entry_no) = 1
)
SELECT order_id, status, CASE WHEN status = 'Filled' THEN price END AS traded_price,
       CASE WHEN traded_price IS NOT NULL THEN updated END AS traded_at
FROM (SELECT DISTINCT order_id FROM {{placed_orders}}) LEFT JOIN latest USING (order_id)
