SELECT config_id, trade_date, entry_time, leg_no, side, option_type, units, entry_ts, spot, strike, expiry, contract,
       entry_price
FROM {{entered_legs}}
