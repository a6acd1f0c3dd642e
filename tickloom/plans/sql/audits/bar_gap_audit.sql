WITH contracts AS (
    SELECT description AS contract, min(name) AS underlying
    FROM instrument_master JOIN watchlist USING (name) WHERE kind = 'index' GROUP BY ALL
), present AS (
    SELECT DISTINCT name AS contract, datetime FROM fo_bars WHERE datetime IS NOT NULL AND close IS NOT NULL
), days AS (
    SELECT DISTINCT contract, datetime::DATE AS trade_date, underlying, spot_name
    FROM present JOIN contracts USING (contract) JOIN watchlist ON name = underlying
), slots AS (
    SELECT d.contract, trade_date, underlying, e.datetime, e.datetime IS NOT NULL AND p.datetime IS NULL AS is_missing,
           count(p.datetime) OVER (PARTITION BY d.contract, trade_date ORDER BY e.datetime) AS bars_so_far
    FROM days d
    LEFT JOIN (SELECT DISTINCT name, datetime FROM equity_bars WHERE close IS NOT NULL) e
        ON e.name = spot_name AND e.datetime::DATE = trade_date
    LEFT JOIN present p ON p.contract = d.contract AND p.datetime = e.datetime
)
SELECT contract, trade_date, underlying, count(datetime) AS expected_bars, count(*) FILTER (is_missing) AS missing_bars,
       max(gap) AS longest_gap, min(datetime) FILTER (is_missing) AS first_missing
FROM (SELECT *, count(*) FILTER (is_missing) OVER (PARTITION BY contract, trade_date, bars_so_far) AS gap FROM slots)
GROUP BY ALL
