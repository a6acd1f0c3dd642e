SELECT *, count(*) AS copies FROM fo_bars GROUP BY ALL HAVING copies > 1
