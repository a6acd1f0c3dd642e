-- Per name and time, the most complete version among those with four prices.
SELECT * FROM equity_bars
WHERE name IS NOT NULL AND datetime IS NOT NULL AND open + high + low + close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, datetime
                           ORDER BY volume DESC NULLS LAST, close DESC, high DESC, low DESC, open DESC) = 1
