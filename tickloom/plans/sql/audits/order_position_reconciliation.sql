SELECT order_id, coalesce(filled, 0) AS filled_qty, coalesce(booked, 0)::BIGINT AS booked_qty,
       CASE WHEN e.order_id IS NULL THEN 'no_order' WHEN p.order_id IS NULL THEN 'not_booked'
            WHEN booked_qty < filled_qty THEN 'under_booked' ELSE 'over_booked' END AS problem
FROM (SELECT order_id, max(cum_qty) AS filled FROM order_events GROUP BY ALL) e
FULL JOIN (SELECT order_id, sum(quantity) AS booked FROM {{booked_rows}} GROUP BY ALL) p USING (order_id)
WHERE order_id IS NOT NULL AND filled_qty <> booked_qty
