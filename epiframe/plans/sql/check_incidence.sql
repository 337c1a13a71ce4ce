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
),
inc AS (
SELECT date, location AS country,
       avg(CASE WHEN population = 0 THEN NULL ELSE new_cases / population * 100000 END)
         OVER (PARTITION BY location ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidence_7d
FROM clean
)
SELECT count(*) FILTER (WHERE incidence_7d < 0 OR incidence_7d > 2000) = 0 AS passed,
       count(*) AS total_rows,
       count(*) FILTER (WHERE incidence_7d < 0 OR incidence_7d > 2000) AS out_of_range
FROM inc
