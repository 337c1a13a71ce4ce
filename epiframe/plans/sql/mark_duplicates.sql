SELECT seq, count(*) OVER (PARTITION BY country, date) > 1 AS is_repeated_key
FROM country_days
