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
lagged AS (
  SELECT *, lag(week_cases, 7) OVER (PARTITION BY location ORDER BY date ASC NULLS FIRST) AS prev FROM weeks
),
numbered AS (
  SELECT *, coalesce(prev >= 10 AND week_cases / prev > 1, false) AS grows,
         count(*) FILTER (NOT coalesce(prev >= 10 AND week_cases / prev > 1, false))
           OVER (PARTITION BY location ORDER BY date ASC NULLS FIRST) AS period
  FROM lagged
)
SELECT location, min(date) AS start_date, max(date) AS end_date, count(*) AS days_reported, sum(new_cases) AS new_cases,
       max(incidence_7d) AS peak_incidence_7d
FROM numbered WHERE grows GROUP BY location, period
