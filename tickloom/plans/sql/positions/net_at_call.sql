-- For each call about a position, that position's net quantity at the time.
SELECT call_id, any_value(exchange) AS exchange, sum(sign * quantity)::BIGINT AS net
FROM api_calls c JOIN {{complete_fills}} f USING (account_id, instrument_id, segment)
WHERE product_type = c.args.product AND entry_date <= called_at
  AND (c.args.mode IS DISTINCT FROM 'DayWise' OR entry_date::DATE = called_at::DATE)
GROUP BY call_id
