SELECT seq, fetched_at, country, date FROM country_days ORDER BY seq LIMIT 5
