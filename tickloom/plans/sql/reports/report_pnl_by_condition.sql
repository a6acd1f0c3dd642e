SELECT isodow(trade_date)::INT AS weekday, breakout, (floor(vol_entry / 5) * 5)::INT AS vol_band, count(*) AS days,
       count(DISTINCT report_id) AS reports, count(*) FILTER (profit > 0) AS win_days, avg(profit) AS avg_profit,
       min(profit) AS worst_day
FROM {{report_days_ingest}}
WHERE breakout IS NOT NULL AND vol_entry IS NOT NULL
  AND report_id IN (SELECT min(report_id) FROM backtest_reports GROUP BY content)
GROUP BY ALL
