SELECT place // 100 AS page_no, (place % 100 + 1)::INT AS line_no, place // 100 < max(place // 100) OVER () AS has_next,
       id, order_id, order_date, rtrim(status, ' ') AS status
FROM (SELECT *, row_number() OVER (ORDER BY order_date NULLS LAST, id) - 1 AS place FROM order_events)
