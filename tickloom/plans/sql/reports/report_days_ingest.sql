WITH unpacked AS (
    SELECT *, regexp_extract(cells[3], '^(-?\d+)/(-?\d+)$', ['high', 'low']) AS extremes,
           regexp_extract(cells[4], '^(-?[\d.]+) \((-?[\d.]+)%\)$', ['points', 'pct']) AS gap,
           regexp_extract(cells[5], '^([\d.]+) - ([\d.]+)$', ['entry', 'exit']) AS vol,
           regexp_extract(cells[7], '^(-?[\d.]+) \(([\d.]+)-([\d.]+)\)$', ['change', 'entry', 'exit']) AS spot
    FROM {{first_day_lines}}
)
SELECT report_id, trade_date, cells[2]::BIGINT AS profit,
       try_cast(extremes.high AS BIGINT) AS max_profit, try_cast(extremes.low AS BIGINT) AS max_loss,
       try_cast(gap.points AS DECIMAL(12, 2)) AS gap_points, try_cast(gap.pct AS DECIMAL(12, 2)) AS gap_pct,
       try_cast(vol.entry AS DECIMAL(12, 2)) AS vol_entry, try_cast(vol.exit AS DECIMAL(12, 2)) AS vol_exit,
       CASE cells[6] WHEN 'Day Open > PDH' THEN 'above' WHEN 'Day Open < PDL' THEN 'below'
           WHEN '-' THEN 'none' END AS breakout,
       try_cast(spot.change AS DECIMAL(12, 2)) AS spot_change, try_cast(spot.entry AS DECIMAL(12, 2)) AS spot_entry,
       try_cast(spot.exit AS DECIMAL(12, 2)) AS spot_exit
FROM unpacked
