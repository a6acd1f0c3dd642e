WITH days AS (
    SELECT config_id, pnl_whole AS result, CASE WHEN result > 0 THEN result END AS win,
           CASE WHEN result < 0 THEN result END AS loss,
           list_sum(list_transform(p.legs, lambda leg: leg.lots))::BIGINT AS lots
    FROM {{daily_pnl}} JOIN strategy_params p ON id = config_id
)
SELECT config_id, count(*) AS days, sum(result)::BIGINT AS total_pnl, trunc(avg(result))::BIGINT AS avg_day,
       max(result) AS best_day, min(result) AS worst_day, count(win) AS win_days, count(loss) AS loss_days,
       round(100 * count(win) / count(*))::INT AS win_pct, round(100 * count(loss) / count(*))::INT AS loss_pct,
       trunc(avg(win))::BIGINT AS avg_win, trunc(avg(loss))::BIGINT AS avg_loss, lots,
       count(win) / count(*) * avg(win) / abs(avg(loss)) - count(loss) / count(*) AS expectancy
FROM days GROUP BY config_id, lots
