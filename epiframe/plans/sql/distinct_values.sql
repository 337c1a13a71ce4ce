SELECT DISTINCT country FROM country_days
