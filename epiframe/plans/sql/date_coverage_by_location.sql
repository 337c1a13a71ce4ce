SELECT country, count(*) AS rows, count(DISTINCT d) AS distinct_dates,
       min(d) AS first_date, max(d) AS last_date,
       (max(d) - min(d) + 1) - count(DISTINCT d) AS missing_days
FROM (SELECT country, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM country_days)
GROUP BY country
