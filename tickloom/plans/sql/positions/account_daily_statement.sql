WITH fills AS {{complete_fills}},
days AS (SELECT entry_date::DATE AS trade_date FROM fills UNION SELECT ts::DATE FROM ticks),
traded AS (
    SELECT account_id, exchange, segment, instrument_id, product_type, trade_date, sum(sign * quantity) AS net,
           sum(-sign * value) AS cash, arg_max(traded_price, (entry_date, id)) AS fill_price
    FROM fills JOIN days ON entry_date::DATE <= trade_date
    GROUP BY ALL
), held AS (
    SELECT t.account_id, trade_date, net - coalesce(s.net_qty, 0) AS net, t.cash + coalesce(s.cash, 0) AS cash,
           coalesce(price, fill_price) AS price
    FROM traded t
    ASOF LEFT JOIN {{instant_prices}} p
        ON p.segment = t.segment AND p.instrument_id = t.instrument_id AND ts < trade_date + INTERVAL 1 DAY
    LEFT JOIN {{expiry_settlement}} s
        ON exchange = 'NSEFO' AND s.account_id = t.account_id AND s.instrument_id = t.instrument_id
        AND s.product_type = t.product_type AND expiry <= trade_date AND s.cash IS NOT NULL
), accounts AS (
    SELECT account_id, trade_date, count(*) FILTER (net <> 0) AS open_positions, sum(cash)::DECIMAL(18, 2) AS cash,
           sum(net * price)::DECIMAL(18, 2) AS market_value, sum(cash + net * price)::DECIMAL(18, 2) AS total_pnl
    FROM held GROUP BY ALL
)
SELECT *, (total_pnl - lag(total_pnl, 1, 0) OVER (PARTITION BY account_id ORDER BY trade_date))::DECIMAL(18, 2)
          AS day_pnl
FROM accounts
