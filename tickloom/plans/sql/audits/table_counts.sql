SELECT 'ticks' AS table_name, count(*) AS row_count FROM ticks
UNION ALL SELECT 'fo_bars', count(*) FROM fo_bars
UNION ALL SELECT 'equity_bars', count(*) FROM equity_bars
UNION ALL SELECT 'instrument_master', count(*) FROM instrument_master
UNION ALL SELECT 'watchlist', count(*) FROM watchlist
UNION ALL SELECT 'api_calls', count(*) FROM api_calls
UNION ALL SELECT 'order_events', count(*) FROM order_events
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'subscribers', count(*) FROM subscribers
UNION ALL SELECT 'strategies', count(*) FROM strategies
UNION ALL SELECT 'strategy_params', count(*) FROM strategy_params
UNION ALL SELECT 'backtest_reports', count(*) FROM backtest_reports
