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
),
growth_rows AS (
  SELECT *, growth_factor_7d IS NULL AS is_null_factor,
         coalesce(growth_factor_7d > 10, false) AS is_outlier_factor
  FROM growth
),
incidence AS (
  SELECT date, location AS country,
         avg(CASE WHEN population = 0 THEN NULL ELSE new_cases / population * 100000 END)
           OVER (PARTITION BY location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidence_7d
  FROM clean
)
,
raw_rules AS (
  SELECT CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS nc,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS pop,
         country, date,
         count(*) OVER (PARTITION BY country, date) AS copies
  FROM country_days
),
input_check AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE coalesce(CAST(strptime(date, '%Y-%m-%d') AS DATE) > current_date, false)
                            OR country IS NULL OR date IS NULL OR pop IS NULL
                            OR copies > 1 OR coalesce(pop <= 0, false) OR coalesce(nc, 0) < 0) = 0 AS passed
  FROM raw_rules
),
clean_check AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE location IS NULL OR date IS NULL OR new_cases IS NULL
                            OR people_vaccinated IS NULL OR population IS NULL) = 0
         AND count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM clean))
         AND count(*) FILTER (WHERE location IS NULL
                                OR location NOT IN (SELECT country FROM watch_lists WHERE list_name = 'pair_default' AND country IS NOT NULL)) = 0 AS passed
  FROM clean
)
SELECT 'clean' AS item, 'table' AS kind, (SELECT count(*) FROM clean) AS rows, CAST(NULL AS BOOLEAN) AS passed
UNION ALL SELECT 'incidence_7d', 'table', (SELECT count(*) FROM incidence), NULL
UNION ALL SELECT 'growth_factor_7d', 'table', (SELECT count(*) FROM growth_rows), NULL
UNION ALL SELECT 'check_input', 'check', rows, passed FROM input_check
UNION ALL SELECT 'check_clean', 'check', rows, passed FROM clean_check
UNION ALL SELECT 'check_incidence', 'check', count(*), count(*) FILTER (WHERE incidence_7d < 0 OR incidence_7d > 2000) = 0 FROM incidence
UNION ALL SELECT 'check_growth', 'check', count(*), count(*) FILTER (WHERE growth_factor_7d > 10) = 0 FROM growth_rows
