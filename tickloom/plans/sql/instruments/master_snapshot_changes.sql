WITH listed AS (
    SELECT *, updated_at::DATE AS day FROM instrument_master
    WHERE exchange_segment IS NOT NULL AND exchange_instrument_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, exchange_segment, exchange_instrument_id ORDER BY
        updated_at DESC, description DESC NULLS LAST, series DESC NULLS LAST, lotsize DESC NULLS LAST,
        price_band_low DESC NULLS LAST, price_band_high DESC NULLS LAST) = 1
), pairs AS (
    SELECT day AS snapshot_date, lag(day) OVER (ORDER BY day) AS previous_date FROM (SELECT DISTINCT day FROM listed)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT snapshot_date, previous_date, exchange_segment, exchange_instrument_id,
           concat_ws(',', CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END,
                     CASE WHEN n.series IS DISTINCT FROM o.series THEN 'series' END,
                     CASE WHEN n.lotsize IS DISTINCT FROM o.lotsize THEN 'lotsize' END,
                     CASE WHEN n.price_band_low IS DISTINCT FROM o.price_band_low THEN 'price_band_low' END,
                     CASE WHEN n.price_band_high IS DISTINCT FROM o.price_band_high THEN 'price_band_high' END)
                         AS terms,
           CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed'
                WHEN terms <> '' THEN 'changed' END AS change
    FROM (SELECT * FROM pairs JOIN listed ON day = snapshot_date) n
    FULL JOIN (SELECT * FROM pairs JOIN listed ON day = previous_date) o
        USING (snapshot_date, previous_date, exchange_segment, exchange_instrument_id)
)
SELECT * EXCLUDE (terms), CASE WHEN change = 'changed' THEN terms END AS changed_columns
FROM compared WHERE change IS NOT NULL
