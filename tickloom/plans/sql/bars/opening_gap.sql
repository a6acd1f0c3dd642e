WITH days AS (
    SELECT name, datetime::DATE AS trade_date, arg_min(open, datetime) AS open, arg_max(close, datetime) AS close,
           max(high) AS high, min(low) AS low
    FROM {{usable_equity_bars}} GROUP BY ALL
)
SELECT d.name, d.trade_date, d.open AS day_open, p.close AS prev_close, p.high AS prev_high, p.low AS prev_low,
       (d.open - p.close)::DECIMAL(12, 2) AS gap_points, 100 * gap_points / nullif(p.close, 0) AS gap_pct,
       CASE WHEN d.open > p.high THEN 'above' WHEN d.open < p.low THEN 'below'
            WHEN p.close IS NOT NULL THEN 'none' END AS breakout
FROM days d ASOF LEFT JOIN days p ON d.name = p.name AND d.trade_date > p.trade_date
