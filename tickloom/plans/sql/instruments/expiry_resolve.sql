WITH listed AS {{listed_expiries}},
days AS (
    SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM equity_bars
), weekdays AS (
    SELECT underlying, dates, calendar_date,
           calendar_date + ((11 - isodow(calendar_date)) % 7)::INT AS thu,
           calendar_date + ((10 - isodow(calendar_date)) % 7)::INT AS wed,
           last_day(thu) - ((isodow(last_day(thu)) + 3) % 7)::INT AS last_thu
    FROM (SELECT underlying, list(expiry) AS dates FROM listed GROUP BY ALL), days
)
SELECT underlying, calendar_date,
       CASE WHEN list_contains(dates, thu) THEN thu ELSE wed END AS weekly_expiry,
       list_contains(dates, weekly_expiry) AS weekly_listed,
       CASE WHEN list_contains(dates, last_thu) THEN last_thu ELSE last_thu - 1 END AS monthly_expiry,
       list_contains(dates, monthly_expiry) AS monthly_listed,
       (SELECT min(expiry) FROM listed l WHERE l.underlying = w.underlying AND expiry >= calendar_date) AS next_listed
FROM weekdays w
