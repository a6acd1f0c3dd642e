SELECT *, NULL::BIGINT AS renewed_from FROM subscribers
UNION ALL
SELECT (SELECT max(id) FROM subscribers) + row_number() OVER (ORDER BY id), customer_id, strategy_id, broker_id, 0, 'Y',
       DATE '2021-07-15', DATE '2021-08-14', TIMESTAMP '2021-07-15 18:00:00', TIMESTAMP '2021-07-15 18:00:00', id
FROM subscribers
WHERE upper(is_active) = 'Y' AND coalesce(end_date, start_date + 30) < DATE '2021-07-15'
  AND strategy_id IN (SELECT id FROM strategies)
