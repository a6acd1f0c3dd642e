-- Each booked row once, unpadded, with 1 for a purchase and -1 for a sale.
SELECT DISTINCT ON (id)
    * REPLACE (rtrim(exchange, ' ') AS exchange, rtrim(instrument, ' ') AS instrument,
               rtrim(txn_type, ' ') AS txn_type, rtrim(product_type, ' ') AS product_type),
    CASE upper(rtrim(txn_type, ' ')) WHEN 'B' THEN 1 WHEN 'S' THEN -1 END AS sign,
    CASE rtrim(exchange, ' ') WHEN 'NSECM' THEN 1 WHEN 'NSEFO' THEN 2 END AS segment,
    quantity * traded_price AS value
FROM positions
