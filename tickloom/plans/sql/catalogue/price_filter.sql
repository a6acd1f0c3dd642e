SELECT id, name, price_per_month FROM strategies WHERE price_per_month > 1000
