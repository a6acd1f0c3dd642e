WITH contracts AS (
    SELECT exchange_instrument_id AS instrument_id, min(description) AS contract
    FROM instrument_master WHERE exchange_segment = 'NSEFO' GROUP BY 1
), ranges AS (
    SELECT name AS contract, datetime::DATE AS trade_date, min(low) AS bar_low, max(high) AS bar_high
    FROM fo_bars GROUP BY ALL
)
SELECT instrument_id, trade_date, contract, count(*) AS tick_count, min(price) AS tick_low, max(price) AS tick_high,
       bar_low, bar_high,
       CASE WHEN bar_low + bar_high IS NOT NULL THEN count(*) FILTER (price < bar_low OR price > bar_high) END
           AS ticks_outside
FROM (SELECT *, ts::DATE AS trade_date FROM {{priced_ticks}} WHERE segment = 2)
LEFT JOIN contracts USING (instrument_id) LEFT JOIN ranges USING (contract, trade_date)
GROUP BY instrument_id, trade_date, contract, bar_low, bar_high
