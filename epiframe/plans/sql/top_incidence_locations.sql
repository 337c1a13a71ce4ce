WITH raw AS (
  SELECT seq, country, date,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people_vaccinated,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM country_days
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq) AS rn
  FROM raw
  WHERE new_cases IS NOT NULL AND people_vaccinated IS NOT NULL
),
clean AS (
  SELECT country AS location, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date,
         new_cases, people_vaccinated, population
  FROM firsts
  WHERE rn = 1 AND country IS NOT NULL
)
,
weeks AS (
  SELECT *,
         CASE WHEN count(new_cases) OVER w7 >= 7 THEN sum(new_cases) OVER w7 END AS week_cases
  FROM clean
  WINDOW w7 AS (PARTITION BY location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
prev AS (
  SELECT *,
         lag(week_cases, 7) OVER (PARTITION BY location ORDER BY date ASC NULLS FIRST) AS lagged
  FROM weeks
),
growth AS (
  SELECT location, date, new_cases, people_vaccinated, population, week_cases,
         CASE WHEN lagged >= 10 THEN lagged END AS prev_week_cases,
         week_cases / CASE WHEN lagged >= 10 THEN lagged END AS growth_factor_7d
  FROM prev
),
inc AS (
  SELECT location, date,
         avg(CASE WHEN population = 0 THEN NULL ELSE new_cases / population * 100000 END)
           OVER (PARTITION BY location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidence_7d
  FROM clean
),
side AS (
SELECT g.location, g.date, i.incidence_7d, g.week_cases, g.growth_factor_7d,
       coalesce(g.growth_factor_7d > 10, false) AS is_outlier_factor
FROM growth g JOIN inc i ON g.location = i.location AND g.date IS NOT DISTINCT FROM i.date
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn
  FROM side WHERE date IS NOT NULL AND date <= current_date
),
latest AS (SELECT * FROM ranked WHERE rn = 1 AND incidence_7d IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY incidence_7d DESC, location ASC) AS INTEGER) AS rank,
       location, date, incidence_7d
FROM latest
ORDER BY incidence_7d DESC, location ASC
LIMIT 10
