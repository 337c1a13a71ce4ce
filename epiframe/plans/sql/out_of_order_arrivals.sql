WITH dated AS (
  SELECT country, seq, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d
  FROM country_days WHERE country IS NOT NULL
),
runs AS (
  SELECT country, d,
         max(d) OVER (PARTITION BY country ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM dated WHERE d IS NOT NULL
)
SELECT country, count(*) AS rows, count(*) FILTER (WHERE d < before) AS out_of_order_rows
FROM runs GROUP BY country
