SELECT report_id, try_strptime(regexp_extract(cells[1], '^(\d\d? \w{3} \d{4}) \(.*\)$', 1), '%d %b %Y')::DATE
       AS trade_date,
       cells
FROM {{report_lines}}
WHERE len(cells) >= 7 AND trade_date IS NOT NULL AND regexp_full_match(cells[2], '[+-]?\d+')
QUALIFY row_number() OVER (PARTITION BY report_id, trade_date ORDER BY line_no) = 1
