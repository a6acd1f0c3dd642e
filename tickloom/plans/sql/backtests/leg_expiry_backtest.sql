WITH types AS (SELECT unnest(['Weekly', 'Monthly']) AS name),
legs AS (
    SELECT o.* EXCLUDE (legs) REPLACE ({'id': o.config_id, 'ce': ce.name, 'pe': pe.name} AS config_id),
           unnest(legs, max_depth := 2), generate_subscripts(legs, 1)::INT AS leg_no
    FROM {{opened_runs}} o, types ce, types pe
), dated AS (
    SELECT l.*, CASE if(option_type = 'CE', config_id.ce, config_id.pe)
                    WHEN 'Weekly' THEN if(weekly_listed, weekly_expiry, NULL)
                    ELSE if(monthly_listed, monthly_expiry, NULL) END AS expiry
    FROM legs l LEFT JOIN {{expiry_resolve}} e ON e.underlying = l.underlying AND calendar_date = trade_date
), entered AS (
    SELECT l.*, lots::BIGINT * lot_size AS units, CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS sign, contract,
           close AS entry_price
    FROM dated l
    LEFT JOIN {{option_contracts}} USING (underlying, expiry, strike, option_type)
    LEFT JOIN {{usable_fo_bars}} ON name = contract AND datetime = entry_ts
    QUALIFY bool_and(coalesce(expiry >= trade_date AND close IS NOT NULL AND units > 0 AND sign IS NOT NULL
                              AND stop_pct + stop_points IS NULL, false))
        OVER (PARTITION BY config_id, trade_date, entry_time)
), all_leg_bars AS (
    SELECT l.*, datetime, high, low, close
    FROM entered l
    JOIN {{usable_fo_bars}} ON name = contract AND datetime::DATE = trade_date AND datetime BETWEEN entry_ts AND end_ts
)
SELECT config_id.id AS config_id, e.config_id.ce AS ce_expiry_type, e.config_id.pe AS pe_expiry_type, trade_date,
       entry_time, leg_no, expiry, strike, e.contract, e.entry_price, datetime AS exit_ts, price AS exit_price, reason,
       worth AS pnl,
       count(DISTINCT e.config_id) OVER (PARTITION BY e.config_id.id, trade_date, entry_time) = 4 AS comparable
FROM entered e JOIN {{bars_until_exit}} USING (config_id, trade_date, entry_time, leg_no)
WHERE reason IS NOT NULL
