-- Each run's combined result at each of its moments, as the running sum of its legs' changes.
WITH changes AS (
    SELECT *, worth - lag(worth, 1, 0) OVER leg AS change
    FROM {{held_leg_bars}}
    WINDOW leg AS (PARTITION BY config_id, trade_date, entry_time, leg_no ORDER BY datetime)
)
SELECT config_id, trade_date, entry_time, entry_ts, datetime, (sum(sum(change)) OVER run)::DECIMAL(18, 2) AS mark
FROM changes
GROUP BY config_id, trade_date, entry_time, entry_ts, datetime
WINDOW run AS (PARTITION BY config_id, trade_date, entry_time ORDER BY datetime)
