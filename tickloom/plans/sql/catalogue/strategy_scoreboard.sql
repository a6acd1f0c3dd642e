WITH subscriptions AS (
    SELECT strategy_id, count(*) AS total, count(*) FILTER (in_term) AS live FROM {{subscription_term}} GROUP BY ALL
), results AS (
    SELECT strategy_id, count(*) AS all_runs, count(*) FILTER (pnl > 0) AS won, sum(pnl) AS profit
    FROM {{run_results}} JOIN subscribers ON id = subscriber_id GROUP BY ALL
)
SELECT id AS strategy_id, name, coalesce(total, 0) AS subscriptions, coalesce(live, 0) AS live_subscriptions,
       (live_subscriptions * price_per_month)::DECIMAL(18, 2) AS monthly_fees, coalesce(all_runs, 0) AS runs,
       coalesce(won, 0) AS winning_runs, coalesce(profit, 0)::DECIMAL(18, 2) AS pnl,
       rank() OVER (ORDER BY coalesce(profit, 0) DESC) AS pnl_rank
FROM strategies LEFT JOIN subscriptions s ON s.strategy_id = id LEFT JOIN results r ON r.strategy_id = id
