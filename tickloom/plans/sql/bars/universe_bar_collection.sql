WITH names AS (
    SELECT CASE exchange_segment WHEN 'NSECM' THEN 1 WHEN 'NSEFO' THEN 2 END AS segment,
           exchange_instrument_id AS instrument_id, instrument_type,
           CASE WHEN instrument_type = 8 THEN name ELSE description END AS instrument_name
    FROM {{instrument_universe}}
    QUALIFY row_number() OVER (PARTITION BY segment, instrument_id
                               ORDER BY instrument_type, instrument_name NULLS LAST) = 1
)
SELECT segment, instrument_id, instrument_type, instrument_name, date_trunc('minute', ts) AS datetime,
       arg_min(price, tick_no) AS open, max(price) AS high, min(price) AS low, arg_max(price, tick_no) AS close,
       coalesce(sum(quantity), 0)::BIGINT AS volume, count(*) AS tick_count
FROM names JOIN {{priced_ticks}} USING (segment, instrument_id)
GROUP BY ALL
