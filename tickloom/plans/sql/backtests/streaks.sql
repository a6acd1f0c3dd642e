WITH turns AS (
    SELECT config_id, trade_date, sign(pnl_whole) AS outcome,
           outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY config_id ORDER BY trade_date) AS turned
    FROM {{daily_pnl}}
), spells AS (
    SELECT config_id, outcome, began, count(*) AS length
    FROM (SELECT *, max(trade_date) FILTER (turned) OVER (PARTITION BY config_id ORDER BY trade_date) AS began
        FROM turns)
    GROUP BY ALL
)
SELECT config_id,
       coalesce(max(length) FILTER (outcome = 1), 0) AS max_win_streak,
       first(began ORDER BY length DESC, began) FILTER (outcome = 1) AS win_streak_start,
       coalesce(max(length) FILTER (outcome = -1), 0) AS max_loss_streak,
       first(began ORDER BY length DESC, began) FILTER (outcome = -1) AS loss_streak_start
FROM spells GROUP BY ALL
