SELECT (row_number() OVER (ORDER BY datetime DESC NULLS LAST, name, open, high, low, close, volume, oi))::INT
       AS row_no, *
FROM fo_bars
QUALIFY row_no <= 10
