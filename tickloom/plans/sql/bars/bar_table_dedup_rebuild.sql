SELECT DISTINCT * FROM fo_bars
