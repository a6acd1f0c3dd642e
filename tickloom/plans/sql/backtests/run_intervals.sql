-- Each run with its interval as timestamps, its index's terms and its configuration's settings.
SELECT r.*, trade_date + entry_time::TIME AS start_ts, trade_date + r.end_time::TIME AS end_ts,
       spot_name, step, lot_size, legs, move_stop_to_cost, target, stop_loss
FROM {{entry_schedule}} r JOIN watchlist w ON w.name = r.underlying JOIN strategy_params p ON p.id = config_id
