SELECT p.id AS params_id, strategy_id, s.name AS strategy_name, min_multiplier, capital_required, price_per_month,
       description, p.name AS params_name, script_name,
       CASE WHEN start_time IS NOT NULL THEN coalesce(array_to_string(start_time, ','), '') END AS start_times,
       repair_time, end_time, target, stop_loss
FROM strategy_params p JOIN strategies s ON s.id = strategy_id
