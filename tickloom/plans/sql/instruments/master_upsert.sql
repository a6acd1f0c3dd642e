SELECT * EXCLUDE (recency, updated_at), min(updated_at) OVER instrument AS created_at, updated_at
FROM {{master_by_recency}}
WHERE exchange_segment IS NOT NULL AND exchange_instrument_id IS NOT NULL AND updated_at IS NOT NULL
WINDOW instrument AS (PARTITION BY exchange_segment, exchange_instrument_id)
QUALIFY recency = min(recency) OVER instrument
