SELECT segment, instrument_id, ts, arg_max(price, seq) AS price FROM ticks WHERE price > 0 GROUP BY ALL
