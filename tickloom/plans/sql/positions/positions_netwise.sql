WITH nets AS (
    SELECT account_id, exchange, segment, instrument_id, product_type, sum(sign * quantity)::BIGINT AS net_qty,
           sum(-sign * value)::DECIMAL(18, 2) AS cash
    FROM {{complete_fills}} WHERE entry_date <= TIMESTAMP '2021-07-15 15:30:00' GROUP BY ALL
), prices AS (
    SELECT segment, instrument_id, arg_max(price, ts) AS ltp
    FROM {{instant_prices}} WHERE ts <= TIMESTAMP '2021-07-15 15:30:00' GROUP BY ALL
)
SELECT account_id, exchange, instrument_id, product_type, net_qty, cash, ltp,
       (CASE WHEN net_qty = 0 THEN cash ELSE cash + net_qty * ltp END)::DECIMAL(18, 2) AS mtm
FROM nets LEFT JOIN prices USING (segment, instrument_id)
