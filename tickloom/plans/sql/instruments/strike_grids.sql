-- Each index's strikes, from the bars of this July alone and from those of any July.
WITH seen AS (
    SELECT m.name, any_year, min(strike_price) AS lowest, max(strike_price) AS highest
    FROM instrument_master m
    JOIN (SELECT DISTINCT name, unnest(CASE WHEN year(datetime) = 2021 THEN [true, false] ELSE [true] END) AS any_year
          FROM fo_bars WHERE month(datetime) = 7) b ON b.name = m.description
    GROUP BY ALL
), indices AS (
    SELECT *, unnest([true, false]) AS any_year FROM watchlist WHERE kind = 'index' AND step > 0
)
SELECT name AS underlying, any_year,
       (unnest(generate_series((least(lowest, low) * 100)::BIGINT, (greatest(highest, high) * 100)::BIGINT, step * 100))
        * 0.01)::DECIMAL(12, 2) AS strike
FROM indices LEFT JOIN seen USING (name, any_year)
