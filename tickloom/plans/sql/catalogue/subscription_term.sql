SELECT id, customer_id, strategy_id, start_date, coalesce(end_date, start_date + 30) AS term_end,
       coalesce(upper(is_active) = 'Y' AND DATE '2021-07-15' BETWEEN start_date AND term_end, false) AS in_term
FROM subscribers
