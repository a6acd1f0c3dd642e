WITH lines AS {{report_lines}},
summaries AS (
    SELECT report_id, min(block) AS block, min(line_no) AS first_no FROM lines
    WHERE starts_with(line, 'Overall Profit') GROUP BY ALL
), grids AS (
    SELECT report_id, min(block) AS block, min(line_no) AS header_no FROM lines WHERE trimmed[2] = 'Jan' GROUP BY ALL
), figures AS (
    SELECT report_id, line_no, 'summary' AS section, trimmed[1] AS label,
           regexp_extract(trimmed[2], '-?\d+(\.\d+)?') AS figure,
           regexp_extract(trimmed[2], '\((\d+)\)', 1) AS day_count
    FROM lines JOIN summaries USING (report_id, block) WHERE line_no >= first_no
    UNION ALL
    SELECT report_id, line_no, 'grid', trimmed[1] || '-' || if(place = 13, 'total', printf('%02d', place)),
           trimmed[place + 1], NULL
    FROM lines JOIN grids USING (report_id, block), range(1, 14) places(place) WHERE line_no > header_no
)
SELECT report_id, section, label, try_cast(figure AS DECIMAL(18, 2)) AS figure, try_cast(day_count AS INT) AS day_count
FROM figures
QUALIFY row_number() OVER (PARTITION BY report_id, section, label ORDER BY line_no) = 1
