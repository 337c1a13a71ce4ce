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
  SELECT code, date, arg_min(new_cases, seq) AS new_cases
  FROM complete WHERE date IS NOT NULL AND code IS NOT NULL GROUP BY code, date
),
daily AS (
  SELECT l.continent, CAST(strptime(f.date, '%Y-%m-%d') AS DATE) AS date, count(*) AS countries,
         sum(f.new_cases) AS new_cases, sum(l.population) AS population
  FROM firsts f JOIN locations l ON f.code = l.code
  WHERE l.continent IS NOT NULL AND l.population > 0 AND NOT isnan(l.population)
  GROUP BY l.continent, f.date
)
SELECT continent, date, countries, new_cases, population,
       avg(new_cases / population * 100000)
         OVER (PARTITION BY continent ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidence_7d
FROM daily
