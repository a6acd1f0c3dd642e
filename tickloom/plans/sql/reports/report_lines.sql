-- Every line of every report; ``block`` counts the blank lines so far.
SELECT *, string_split(line, ',') AS cells, list_transform(cells, lambda cell: trim(cell)) AS trimmed,
       count(*) FILTER (trim(line) = '') OVER (PARTITION BY report_id ORDER BY line_no) AS block
FROM (
    SELECT report_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT report_id, regexp_split_to_array(content, '\r?\n') AS lines FROM backtest_reports)
)
