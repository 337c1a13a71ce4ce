WITH raw AS (
  SELECT seq, fetched_at, country, date,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM country_days
),
flagged AS (
  SELECT *,
         coalesce(CAST(strptime(date, '%Y-%m-%d') AS DATE) > current_date, false) AS f_future,
         (country IS NULL OR date IS NULL OR population IS NULL) AS f_null,
         count(*) OVER (PARTITION BY country, date) > 1 AS f_repeat,
         coalesce(population <= 0, false) AS f_pop,
         coalesce(new_cases, 0) < 0 AS f_neg
  FROM raw
)
SELECT country, count(*) AS rows,
       count(*) FILTER (WHERE f_future) AS future_dates,
       count(*) FILTER (WHERE f_null) AS null_keys,
       count(*) FILTER (WHERE f_repeat) AS repeated_key_rows,
       count(*) FILTER (WHERE f_pop) AS population_not_positive,
       count(*) FILTER (WHERE f_neg) AS negative_cases
FROM flagged GROUP BY country
