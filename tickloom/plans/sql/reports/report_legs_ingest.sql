WITH unpacked AS (
    SELECT report_id, trade_date, generate_subscripts(cells[8:], 1)::INT AS leg_no,
           regexp_extract(unnest(cells[8:]),
                          '^(-?[\d.]+) \(([\d.]+)-([\d.]+) = (-?[\d.]+)\) (\d+)(CE|PE)(?: (\d\d:\d\d:\d\d))?$',
                          ['pnl', 'entry', 'exit', 'move', 'strike', 'kind', 'hit']) AS leg
    FROM {{first_day_lines}}
)
SELECT report_id, trade_date, leg_no, leg.pnl::DECIMAL(18, 2) AS pnl, leg.entry::DECIMAL(12, 2) AS entry_price,
       leg.exit::DECIMAL(12, 2) AS exit_price, leg.move::DECIMAL(12, 2) AS price_move, leg.strike::BIGINT AS strike,
       leg.kind AS option_type, nullif(leg.hit, '') AS hit_time
FROM unpacked WHERE leg.kind <> ''
