SELECT config_id, trade_date, entry_time, leg_no, contract, entry_price, datetime AS exit_ts, price AS exit_price,
       reason, worth AS pnl
FROM {{held_leg_bars}}
WHERE reason IS NOT NULL
