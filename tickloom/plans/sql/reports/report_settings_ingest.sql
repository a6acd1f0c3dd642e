WITH lines AS {{report_lines}},
headers AS (
    SELECT report_id, min(block) AS block, min(line_no) AS header_no FROM lines
    WHERE starts_with(line, 'Lot Size, Action Type') GROUP BY ALL
), pairs AS (
    SELECT report_id, trimmed[place] AS label, nullif(trimmed[place + 1], '') AS value
    FROM (SELECT *, generate_subscripts(trimmed, 1) AS place FROM lines
        WHERE NOT starts_with(line, 'Lot Size, Action Type'))
    QUALIFY row_number() OVER (PARTITION BY report_id, label ORDER BY line_no, place) = 1
), settings AS (
    SELECT report_id, map_from_entries(list((label, value))) AS setting FROM pairs GROUP BY ALL
)
SELECT report_id, (line_no - header_no)::INT AS leg_no, try_cast(regexp_extract(trimmed[1], '^-?\d+$') AS INT) AS lots,
       nullif(trimmed[2], '') AS side, nullif(trimmed[3], '') AS segment,
       CASE trimmed[4] WHEN 'CALL' THEN 'CE' WHEN 'PUT' THEN 'PE' END AS option_type,
       try_cast(regexp_extract(trimmed[5], '^(.*?) *%$', 1) AS DECIMAL(12, 2)) AS target_pct,
       try_cast(regexp_extract(trimmed[6], '^(.*?) *%$', 1) AS DECIMAL(12, 2)) AS stop_pct,
       nullif(upper(trimmed[7]), '') AS underlying, nullif(trimmed[8], '') AS expiry_type,
       setting['Square Off'] AS square_off,
       CASE setting['Move SL to Cost'] WHEN 'True' THEN true WHEN 'False' THEN false END AS move_sl_to_cost,
       try_strptime(setting['From Date'][5:], '%b %d %Y')::DATE AS from_date,
       try_strptime(setting['To Date'][5:], '%b %d %Y')::DATE AS to_date,
       nullif(regexp_extract(setting['Entry Time'], '^([01]\d|2[0-3]):[0-5]\d$'), '') || ':00' AS entry_time,
       nullif(regexp_extract(setting['Exit Time'], '^([01]\d|2[0-3]):[0-5]\d$'), '') || ':00' AS exit_time,
       try_cast(setting['Target Profit'] AS DECIMAL(18, 2)) AS target_profit,
       try_cast(setting['Stop Loss'] AS DECIMAL(18, 2)) AS stop_loss, setting['Strategy Type'] AS strategy_type
FROM lines JOIN headers USING (report_id, block) JOIN settings USING (report_id)
WHERE line_no > header_no
