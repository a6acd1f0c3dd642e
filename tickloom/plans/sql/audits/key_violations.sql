SELECT 'fo_bars' AS table_name, name, datetime, NULL::BIGINT AS id, count(*) AS row_count, count(DISTINCT b) AS versions
FROM fo_bars b WHERE name IS NOT NULL AND datetime IS NOT NULL GROUP BY name, datetime HAVING count(*) > 1
UNION ALL
SELECT 'equity_bars', name, datetime, NULL, count(*), count(DISTINCT b)
FROM equity_bars b WHERE name IS NOT NULL AND datetime IS NOT NULL GROUP BY name, datetime HAVING count(*) > 1
UNION ALL
SELECT 'positions', NULL, NULL, id, count(*), count(DISTINCT p) FROM positions p GROUP BY id HAVING count(*) > 1
