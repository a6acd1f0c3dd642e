SELECT segment, instrument_id, price, ts, seq FROM ticks WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY segment, instrument_id ORDER BY ts DESC, seq DESC) = 1
