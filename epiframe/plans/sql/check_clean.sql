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
groups AS (
  SELECT location, date, new_cases, people_vaccinated, population, count(*) AS copies
  FROM clean GROUP BY ALL
),
totals AS (
  SELECT coalesce(sum(copies), 0) AS total_rows,
         coalesce(sum(copies) FILTER (WHERE location IS NULL OR date IS NULL OR new_cases IS NULL
                                       OR people_vaccinated IS NULL OR population IS NULL), 0) AS null_rows,
         coalesce(sum(copies - 1), 0) AS duplicate_rows,
         coalesce(sum(copies) FILTER (WHERE location IS NULL OR location NOT IN
             (SELECT country FROM watch_lists WHERE list_name = 'pair_default')), 0) AS outside_rows
  FROM groups
)
SELECT null_rows = 0 AND duplicate_rows = 0 AND outside_rows = 0 AS passed,
       CAST(total_rows AS BIGINT) AS total_rows,
       list_filter([CASE WHEN null_rows > 0 THEN 'null_values' END,
                    CASE WHEN duplicate_rows > 0 THEN 'duplicate_rows' END,
                    CASE WHEN outside_rows > 0 THEN 'outside_allowed' END], lambda x: x IS NOT NULL) AS errors
FROM totals
