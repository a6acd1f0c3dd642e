WITH packed AS (
    SELECT list_transform(string_split(name[2:-2], ','),
                          lambda text: nullif(regexp_replace(text, '^"(.*)"$', '\1'), '')) AS f
    FROM fo_bars WHERE name LIKE '(%)'
), restored AS (
    SELECT f, f[1] AS name,
           CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN date_trunc('second', try_cast(f[2] AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS datetime,
           try_cast(f[3] AS DECIMAL(12, 2)) AS open, try_cast(f[4] AS DECIMAL(12, 2)) AS high,
           try_cast(f[5] AS DECIMAL(12, 2)) AS low, try_cast(f[6] AS DECIMAL(12, 2)) AS close,
           try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS BIGINT) AS volume,
           try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS BIGINT) AS oi
    FROM packed WHERE len(f) = 8
)
SELECT * EXCLUDE (f), true AS repaired FROM restored
WHERE list_count(f) = (name IS NOT NULL)::INT + (datetime IS NOT NULL)::INT
                      + list_count([open, high, low, close]) + list_count([volume, oi])
UNION ALL
SELECT *, false FROM fo_bars WHERE name IS NULL OR name NOT LIKE '(%)'
