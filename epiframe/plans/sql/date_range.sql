SELECT min(d) AS min_date, max(d) AS max_date
FROM (SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM country_days)
