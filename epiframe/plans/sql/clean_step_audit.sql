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
firsts AS (SELECT country, date, min(seq) AS first_seq FROM complete GROUP BY country, date)
SELECT r.seq, r.country, r.date,
       CASE WHEN r.new_cases IS NULL OR r.people_vaccinated IS NULL THEN 'incomplete'
            WHEN f.first_seq < r.seq THEN 'repeated'
            WHEN r.country IS NULL OR r.country NOT IN (SELECT country FROM watch_lists WHERE list_name = 'pair_default') THEN 'not_allowed'
            ELSE 'kept' END AS outcome,
       CASE WHEN r.new_cases IS NOT NULL AND r.people_vaccinated IS NOT NULL THEN f.first_seq END AS first_seq
FROM raw r LEFT JOIN firsts f ON r.country IS NOT DISTINCT FROM f.country AND r.date IS NOT DISTINCT FROM f.date
