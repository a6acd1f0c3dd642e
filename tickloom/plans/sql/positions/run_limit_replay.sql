WITH fills AS (
    SELECT *, entry_date::DATE AS trade_date
    FROM {{complete_fills}}
    JOIN (SELECT order_id, min(subscriber_id) AS subscriber_id FROM order_events GROUP BY ALL) USING (order_id)
    WHERE run_counter IS NOT NULL AND subscriber_id IS NOT NULL
), runs AS (
    SELECT subscriber_id, run_counter, trade_date, min(entry_date) AS first_fill FROM fills GROUP BY ALL
), checks AS (
    SELECT *, unnest(generate_series(date_trunc('minute', first_fill) + INTERVAL 1 MINUTE,
                                     trade_date + TIME '15:30:00', INTERVAL 1 MINUTE)) AS check_ts
    FROM runs
), held AS (
    SELECT subscriber_id, run_counter, trade_date, check_ts, exchange, segment, instrument_id,
           sum(sign * quantity) AS net, sum(-sign * value) AS cash,
           arg_max(traded_price, (entry_date, id)) AS fill_price
    FROM checks JOIN fills USING (subscriber_id, run_counter, trade_date)
    WHERE entry_date <= check_ts
    GROUP BY ALL
), marks AS (
    SELECT subscriber_id, run_counter, trade_date, check_ts,
           sum(cash + net * coalesce(price, fill_price))::DECIMAL(18, 2) AS mark
    FROM held h
    ASOF LEFT JOIN {{instant_prices}} p
        ON p.segment = h.segment AND p.instrument_id = h.instrument_id AND ts::DATE = trade_date AND ts <= check_ts
    GROUP BY ALL
), limits AS (
    SELECT s.id AS subscriber_id, target, stop_loss
    FROM subscribers s JOIN strategy_params p USING (strategy_id)
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY p.id) = 1
), judged AS (
    SELECT *, CASE WHEN mark <= stop_loss THEN 'stop' WHEN mark >= target THEN 'target' END AS breach
    FROM marks LEFT JOIN limits USING (subscriber_id)
)
SELECT subscriber_id, run_counter, trade_date, max(mark) AS max_mark, min(mark) AS min_mark,
       arg_max(mark, check_ts) AS last_mark,
       coalesce(arg_min(breach, check_ts) FILTER (breach IS NOT NULL), 'none') AS reason,
       min(check_ts) FILTER (breach IS NOT NULL) AS hit_ts,
       arg_min(mark, check_ts) FILTER (breach IS NOT NULL) AS hit_mark
FROM runs LEFT JOIN judged USING (subscriber_id, run_counter, trade_date)
GROUP BY ALL
