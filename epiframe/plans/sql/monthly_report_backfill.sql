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
runs AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), INTERVAL 1 MONTH)) AS DATE)) AS run_date
  FROM country_days
),
firsts AS (
  SELECT run_date, country AS location, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, new_cases, population,
         row_number() OVER (PARTITION BY run_date, country, date ORDER BY seq) AS rn
  FROM complete JOIN runs ON CAST(fetched_at AS DATE) <= run_date
  WHERE country IS NOT NULL
),
weeks AS (
  SELECT *, CASE WHEN count(*) OVER w7 >= 7 THEN sum(new_cases) OVER w7 END AS week_cases,
         avg(new_cases / nullif(population, 0) * 100000) OVER w7 AS incidence_7d
  FROM firsts WHERE rn = 1
  WINDOW w7 AS (PARTITION BY run_date, location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
lagged AS (
  SELECT *, lag(week_cases, 7) OVER (PARTITION BY run_date, location ORDER BY date ASC NULLS FIRST) AS prev FROM weeks
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, location ORDER BY date DESC) AS n FROM lagged WHERE date <= run_date
)
SELECT run_date, location, date, incidence_7d, week_cases / CASE WHEN prev >= 10 THEN prev END AS growth_factor_7d,
       coalesce(week_cases / CASE WHEN prev >= 10 THEN prev END > 10, false) AS is_outlier_factor
FROM newest WHERE n = 1
