-- Each priced tick once, numbered in order of trading.
SELECT *, row_number() OVER (ORDER BY ts, seq) AS tick_no FROM (SELECT DISTINCT ON (seq) * FROM ticks WHERE price > 0)
