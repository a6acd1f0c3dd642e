SELECT segment, period, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT instrument_id) AS instruments,
       count(DISTINCT (instrument_id, date_trunc('minute', ts))) AS minute_bars
FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m')]) AS period FROM ticks WHERE price > 0)
GROUP BY ALL
