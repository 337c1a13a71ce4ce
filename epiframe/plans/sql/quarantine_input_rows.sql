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
),
listed AS (
  SELECT seq, country, date,
         list_filter([CASE WHEN f_future THEN 'no_future_dates' END,
                      CASE WHEN f_null THEN 'keys_not_null' END,
                      CASE WHEN f_repeat THEN 'unique_key' END,
                      CASE WHEN f_pop THEN 'population_positive' END,
                      CASE WHEN f_neg THEN 'new_cases_non_negative' END], lambda x: x IS NOT NULL) AS violations
  FROM flagged
)
SELECT * FROM listed WHERE len(violations) > 0
