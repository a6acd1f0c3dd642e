WITH configs AS (
    SELECT p.id AS config_id, w.name AS underlying, spot_name, start_time, coalesce(end_time, '15:05:00') AS end_time,
           from_date, to_date
    FROM strategy_params p JOIN watchlist w ON kind = 'index' AND p.underlying IN (w.name, w.alias)
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY w.name) = 1
)
SELECT DISTINCT config_id, trade_date, entry_time, end_time, underlying
FROM (SELECT *, unnest(start_time) AS entry_time FROM configs)
JOIN (SELECT DISTINCT name AS spot_name, datetime::DATE AS trade_date FROM equity_bars WHERE datetime IS NOT NULL)
    USING (spot_name)
WHERE (from_date IS NULL OR trade_date >= from_date) AND (to_date IS NULL OR trade_date <= to_date)
  AND regexp_full_match(entry_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND entry_time < end_time
