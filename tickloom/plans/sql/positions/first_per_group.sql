SELECT id, instrument, account_id, entry_date, quantity, traded_price
FROM {{booked_rows}}
QUALIFY id = min(id) OVER (PARTITION BY instrument)
