WITH moves AS (
    SELECT account_id, exchange, instrument_id, args, sign(net) * least(abs(net), args.qty) AS moved
    FROM {{good_calls}} JOIN {{net_at_call}} USING (call_id)
    WHERE route = 'convert' AND args.qty > 0 AND args.product <> args.new_product AND net <> 0
), flows AS (
    SELECT account_id, exchange, instrument_id, product_type, sign * quantity AS net, 0 AS moved FROM {{complete_fills}}
    UNION ALL SELECT account_id, exchange, instrument_id, args.product, 0, -moved FROM moves
    UNION ALL SELECT account_id, exchange, instrument_id, args.new_product, 0, moved FROM moves
)
SELECT account_id, exchange, instrument_id, product_type, sum(net)::BIGINT AS net_before,
       sum(moved)::BIGINT AS moved_qty, sum(net + moved)::BIGINT AS net_after
FROM flows GROUP BY ALL
