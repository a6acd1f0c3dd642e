SELECT account_id, instrument_id, sum(sign * quantity)::BIGINT AS holding_qty,
       sum(value) FILTER (sign = 1) / nullif(sum(quantity) FILTER (sign = 1), 0) AS buy_avg,
       (min(entry_date) FILTER (sign = 1))::DATE AS first_bought
FROM {{complete_fills}}
WHERE exchange = 'NSECM' AND product_type <> 'MIS' AND entry_date < TIMESTAMP '2021-07-15'
GROUP BY ALL HAVING holding_qty > 0
