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
pairs AS (
  SELECT country AS location, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, count(*) AS reports,
         arg_min(new_cases, seq) AS first_cases, arg_max(new_cases, seq) AS latest_cases,
         arg_min(coalesce(population, 0), seq) AS first_population, arg_max(coalesce(population, 0), seq) AS latest_population
  FROM complete WHERE country IS NOT NULL GROUP BY country, complete.date
),
weeks AS (
  SELECT *,
         CASE WHEN count(*) OVER w7 >= 7 THEN sum(first_cases) OVER w7 END AS first_week,
         CASE WHEN count(*) OVER w7 >= 7 THEN sum(latest_cases) OVER w7 END AS latest_week,
         avg(first_cases / nullif(first_population, 0) * 100000) OVER w7 AS first_incidence,
         avg(latest_cases / nullif(latest_population, 0) * 100000) OVER w7 AS latest_incidence
  FROM pairs
  WINDOW w7 AS (PARTITION BY location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
lagged AS (
  SELECT *, lag(first_week, 7) OVER w AS first_prev, lag(latest_week, 7) OVER w AS latest_prev
  FROM weeks WINDOW w AS (PARTITION BY location ORDER BY date ASC NULLS FIRST)
)
SELECT location, date, reports, first_cases, latest_cases, first_incidence, latest_incidence,
       first_week / CASE WHEN first_prev >= 10 THEN first_prev END AS first_growth,
       latest_week / CASE WHEN latest_prev >= 10 THEN latest_prev END AS latest_growth
FROM lagged
