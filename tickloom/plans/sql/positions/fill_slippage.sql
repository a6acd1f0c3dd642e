WITH placed AS (
    SELECT * FROM {{booked_rows}}
    LEFT JOIN (SELECT order_id, min(order_date) AS placed_at FROM order_events GROUP BY ALL) USING (order_id)
    WHERE sign IS NOT NULL AND value IS NOT NULL AND broker_id IS NOT NULL AND entry_date IS NOT NULL
), marked AS (
    SELECT p.*, CASE WHEN ts::DATE = placed_at::DATE THEN price END AS market
    FROM placed p
    ASOF LEFT JOIN {{instant_prices}} t ON p.segment = t.segment AND p.instrument_id = t.instrument_id
        AND placed_at >= ts
)
SELECT broker_id, entry_date::DATE AS trade_date, count(*) AS fills, count(market) AS priced_fills,
       coalesce(sum(value) FILTER (market IS NOT NULL), 0)::DECIMAL(18, 2) AS turnover,
       coalesce(sum(sign * quantity * (traded_price - market)), 0)::DECIMAL(18, 2) AS slippage
FROM marked GROUP BY ALL
