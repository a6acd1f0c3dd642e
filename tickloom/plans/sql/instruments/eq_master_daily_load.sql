SELECT snapshot_date, exchange_segment, exchange_instrument_id, instrument_type, name, description, series,
       name_with_series, instrument_id, price_band_high, price_band_low, freeze_qty, ticksize, lotsize
FROM {{master_dump_lines}}
WHERE segment = 1 AND fields <= 13 AND series IN ('EQ', 'BE')
QUALIFY row_number() OVER (PARTITION BY snapshot_date, exchange_instrument_id ORDER BY called_at, call_id, line_no) = 1
