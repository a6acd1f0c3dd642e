SELECT id, name FROM strategies WHERE regexp_matches(name, '^[aeiou]') AND ends_with(name, 'er')
