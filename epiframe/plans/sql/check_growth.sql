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
  WHERE rn = 1 AND country IN (SELECT country FROM watch_lists WHERE list_name = 'pair_default')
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
)
SELECT count(*) FILTER (WHERE growth_factor_7d > 10) = 0 AS passed,
       count(*) FILTER (WHERE growth_factor_7d > 10) AS outliers,
       'Growth factors above 10 may come from very small case counts in the previous week, not from real outbreaks.' AS note
FROM growth
