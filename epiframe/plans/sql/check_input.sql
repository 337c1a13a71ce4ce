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
SELECT CAST(1 AS INTEGER) AS rule_no, 'no_future_dates' AS rule,
       count(*) FILTER (WHERE f_future) = 0 AS passed,
       count(*) FILTER (WHERE f_future) AS affected_rows,
       CASE WHEN count(*) FILTER (WHERE f_future) = 0 THEN 'OK' ELSE 'rows dated after the reference day' END AS note
FROM flagged
UNION ALL
SELECT CAST(2 AS INTEGER) AS rule_no, 'keys_not_null' AS rule,
       count(*) FILTER (WHERE f_null) = 0 AS passed,
       count(*) FILTER (WHERE f_null) AS affected_rows,
       CASE WHEN count(*) FILTER (WHERE f_null) = 0 THEN 'OK' ELSE 'rows missing country, date or population' END AS note
FROM flagged
UNION ALL
SELECT CAST(3 AS INTEGER) AS rule_no, 'unique_key' AS rule,
       count(*) FILTER (WHERE f_repeat) = 0 AS passed,
       count(*) FILTER (WHERE f_repeat) AS affected_rows,
       CASE WHEN count(*) FILTER (WHERE f_repeat) = 0 THEN 'OK' ELSE 'rows whose (country, date) pair is repeated' END AS note
FROM flagged
UNION ALL
SELECT CAST(4 AS INTEGER) AS rule_no, 'population_positive' AS rule,
       count(*) FILTER (WHERE f_pop) = 0 AS passed,
       count(*) FILTER (WHERE f_pop) AS affected_rows,
       CASE WHEN count(*) FILTER (WHERE f_pop) = 0 THEN 'OK' ELSE 'rows with zero or negative population' END AS note
FROM flagged
UNION ALL
SELECT CAST(5 AS INTEGER) AS rule_no, 'new_cases_non_negative' AS rule,
       count(*) FILTER (WHERE f_neg) = 0 AS passed,
       count(*) FILTER (WHERE f_neg) AS affected_rows,
       CASE WHEN count(*) FILTER (WHERE f_neg) = 0 THEN 'OK' ELSE 'rows with negative new cases' END AS note
FROM flagged
