SELECT call_id, account_id,
       CASE WHEN lower(coalesce(args.xseg, 'fo')) = 'fo' THEN 'NSEFO' ELSE 'NSECM' END AS exchange_segment,
       instrument_id, 'MIS' AS product_type,
       CASE WHEN coalesce(args.sl, 0) = 0 THEN 'MARKET' ELSE 'StopMarket' END AS order_type,
       upper(args.txn_type) AS side, 'DAY' AS time_in_force, 0::BIGINT AS disclosed_quantity, args.qty AS quantity,
       0::DECIMAL(12, 2) AS limit_price, coalesce(args.sl, 0)::DECIMAL(12, 2) AS stop_price, order_id
FROM api_calls LEFT JOIN {{placed_orders}} USING (call_id)
WHERE route = 'place_order' AND args.txn_type IN ('buy', 'sell')
