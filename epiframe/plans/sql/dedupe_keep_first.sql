SELECT seq, fetched_at, country, date
FROM (SELECT seq, fetched_at, country, date,
             row_number() OVER (PARTITION BY country, date ORDER BY seq) AS rn
      FROM country_days)
WHERE rn = 1
