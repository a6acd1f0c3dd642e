SELECT * EXCLUDE (entry_time, stop_pct) FROM {{straddle_days}} WHERE entry_time = '13:00:00' AND stop_pct = 30
