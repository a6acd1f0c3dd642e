SELECT * REPLACE (CASE WHEN id = 504 THEN 1000.00 ELSE capital_required END AS capital_required,
                  CASE WHEN id = 504 THEN TIMESTAMP '2021-07-15 18:00:00' ELSE updated_at END AS updated_at)
FROM strategies
