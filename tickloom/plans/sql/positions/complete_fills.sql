SELECT * FROM {{booked_rows}}
WHERE sign IS NOT NULL AND value IS NOT NULL AND account_id IS NOT NULL AND exchange IS NOT NULL
  AND instrument_id IS NOT NULL AND product_type IS NOT NULL AND entry_date IS NOT NULL
