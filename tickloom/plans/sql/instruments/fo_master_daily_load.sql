SELECT * EXCLUDE (call_id, called_at, segment, line_no, fields)
FROM {{master_dump_lines}}
WHERE segment = 2 AND fields <= 18
QUALIFY row_number() OVER (PARTITION BY snapshot_date, exchange_instrument_id ORDER BY called_at, call_id, line_no) = 1
