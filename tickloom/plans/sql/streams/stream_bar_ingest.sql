SELECT name, datetime, open, high, low, close, volume, oi, strftime(datetime, '%Y-%m') AS trade_month
FROM {{storable_bars}} WHERE instrument_type <> 8
