SELECT account_id, exchange, instrument_id, product_type, entry_date::DATE AS trade_date,
       coalesce(sum(quantity) FILTER (sign = 1), 0)::BIGINT AS buy_qty,
       coalesce(sum(value) FILTER (sign = 1), 0)::DECIMAL(18, 2) AS buy_value,
       buy_value / nullif(buy_qty, 0) AS buy_avg,
       coalesce(sum(quantity) FILTER (sign = -1), 0)::BIGINT AS sell_qty,
       coalesce(sum(value) FILTER (sign = -1), 0)::DECIMAL(18, 2) AS sell_value,
       sell_value / nullif(sell_qty, 0) AS sell_avg, buy_qty - sell_qty AS net_qty
FROM {{complete_fills}}
GROUP BY 1, 2, 3, 4, 5
