-- Per type, name and time, the most complete version among those with a valid key.
SELECT * FROM (
    SELECT *, CASE WHEN ends_with(name, 'FUT') THEN 1 ELSE 2 END AS instrument_type FROM fo_bars
    UNION ALL BY NAME
    SELECT * EXCLUDE (symbol), 8 AS instrument_type FROM equity_bars
)
WHERE datetime IS NOT NULL AND length(name) <= 100
QUALIFY row_number() OVER (PARTITION BY instrument_type, name, datetime ORDER BY volume DESC NULLS LAST,
    close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, oi DESC NULLS LAST) = 1
