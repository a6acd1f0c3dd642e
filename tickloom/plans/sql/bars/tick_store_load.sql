WITH once AS (SELECT DISTINCT seq, segment, instrument_id, ts, price, quantity FROM ticks),
numbered AS (
    SELECT *, ts::DATE AS day, row_number() OVER (session ORDER BY ts, seq) AS place,
           least(place - 1, count(*) OVER session - place, 5) AS reach
    FROM once WHERE price > 0
    WINDOW session AS (PARTITION BY segment, instrument_id, ts::DATE)
), medians AS (
    SELECT t.seq, quantile_disc(price, 0.5) AS median_price
    FROM (SELECT seq, segment, instrument_id, day, unnest(range(place - reach, place + reach + 1)) AS place
          FROM numbered) t
    JOIN numbered USING (segment, instrument_id, day, place)
    GROUP BY ALL
)
SELECT *, CASE WHEN median_price IS NULL THEN 'no_price'
               WHEN price > 5 * median_price OR 5 * price < median_price THEN 'spike'
               ELSE 'kept' END AS outcome
FROM once LEFT JOIN medians USING (seq)
