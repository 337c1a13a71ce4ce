WITH raw AS (
  SELECT seq, fetched_at, country, date, code,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people_vaccinated,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM country_days
),
complete AS (
  SELECT * FROM raw WHERE new_cases IS NOT NULL AND people_vaccinated IS NOT NULL
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq) AS rn FROM complete WHERE country IS NOT NULL
),
clean AS (
  SELECT country AS location, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, new_cases, population FROM firsts WHERE rn = 1
),
weeks AS (
  SELECT *, CASE WHEN count(*) OVER w7 >= 7 THEN sum(new_cases) OVER w7 END AS week_cases,
         avg(new_cases / nullif(population, 0) * 100000) OVER w7 AS incidence_7d
  FROM clean
  WINDOW w7 AS (PARTITION BY location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
known AS (SELECT location, date, incidence_7d AS v FROM weeks WHERE date IS NOT NULL AND incidence_7d IS NOT NULL)
SELECT a.location, b.location AS other_location, count(*) AS shared_dates,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM known a JOIN known b ON a.date = b.date AND a.location <> b.location
WHERE a.location IN (SELECT country FROM watch_lists WHERE list_name = 'pair_default')
GROUP BY a.location, b.location
