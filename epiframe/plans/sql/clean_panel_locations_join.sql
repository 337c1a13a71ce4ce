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
)
SELECT f.country AS location, CAST(strptime(f.date, '%Y-%m-%d') AS DATE) AS date, f.new_cases, f.people_vaccinated,
       f.population, f.code, l.continent, l.population AS location_population, l.population_density, l.median_age,
       l.life_expectancy, l.gdp_per_capita, l.extreme_poverty, l.diabetes_prevalence, l.handwashing_facilities,
       l.hospital_beds_per_thousand, l.human_development_index
FROM firsts f LEFT JOIN locations l ON f.code = l.code
WHERE f.rn = 1
