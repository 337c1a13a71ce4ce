WITH lags AS (
  SELECT country,
         CAST(timezone('UTC', fetched_at) AS DATE) - CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS lag
  FROM country_days
)
SELECT country, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows, max(lag) AS max_lag_days
FROM lags WHERE lag IS NOT NULL GROUP BY country
