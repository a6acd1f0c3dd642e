WITH sized AS (
    SELECT call_id, coalesce(net, 0) AS net_qty,
           CASE WHEN args.qty_type = 'Percentage' THEN args.qty::HUGEINT * abs(net_qty) // 100
               ELSE args.qty END AS wanted,
           greatest(0, least(coalesce(wanted, 0), abs(net_qty)))::BIGINT AS close_qty
    FROM api_calls LEFT JOIN {{net_at_call}} USING (call_id)
    WHERE route = 'squareoff'
)
SELECT call_id, net_qty, CASE WHEN close_qty = 0 THEN NULL WHEN net_qty > 0 THEN 'SELL' ELSE 'BUY' END AS side,
       close_qty
FROM sized
