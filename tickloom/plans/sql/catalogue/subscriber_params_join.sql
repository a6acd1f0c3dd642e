SELECT s.id AS subscriber_id, p.id AS params_id, strategy_id, customer_id, broker_id, is_active, script_name, underlying
FROM subscribers s JOIN strategy_params p USING (strategy_id)
