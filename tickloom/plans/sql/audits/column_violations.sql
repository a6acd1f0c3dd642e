WITH bars AS (
    SELECT 'fo_bars' AS table_name, * FROM fo_bars UNION ALL BY NAME SELECT 'equity_bars' AS table_name,
           * FROM equity_bars
)
SELECT table_name, name, datetime, 'name' AS column_name, 'required' AS rule FROM bars WHERE name IS NULL
UNION ALL SELECT table_name, name, datetime, 'datetime', 'required' FROM bars WHERE datetime IS NULL
UNION ALL SELECT table_name, name, datetime, 'name', 'length' FROM bars WHERE length(name) > 100
UNION ALL SELECT table_name, name, datetime, 'open', 'precision' FROM bars WHERE abs(open) >= 100000
UNION ALL SELECT table_name, name, datetime, 'high', 'precision' FROM bars WHERE abs(high) >= 100000
UNION ALL SELECT table_name, name, datetime, 'low', 'precision' FROM bars WHERE abs(low) >= 100000
UNION ALL SELECT table_name, name, datetime, 'close', 'precision' FROM bars WHERE abs(close) >= 100000
