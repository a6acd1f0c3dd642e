WITH runs AS {{run_intervals}},
seen AS (
    SELECT config_id, trade_date, entry_time, is_spot, arg_min(close, datetime) AS first,
           arg_max(close, datetime) AS last
    FROM (SELECT *, unnest([spot_name, 'VOL INDEX']) AS series, unnest([true, false]) AS is_spot FROM runs)
    JOIN {{usable_equity_bars}} ON name = series AND datetime::DATE = trade_date
        AND datetime BETWEEN start_ts AND end_ts
    GROUP BY ALL
)
SELECT config_id, trade_date, entry_time,
       s.first AS spot_entry, s.last AS spot_exit, (s.last - s.first)::DECIMAL(12, 2) AS spot_change,
       v.first AS vol_entry, v.last AS vol_exit, (v.last - v.first)::DECIMAL(12, 2) AS vol_change
FROM runs
LEFT JOIN (SELECT * FROM seen WHERE is_spot) s USING (config_id, trade_date, entry_time)
LEFT JOIN (SELECT * FROM seen WHERE NOT is_spot) v USING (config_id, trade_date, entry_time)
