SELECT country, 'total_cases' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_cases' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_cases_smoothed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_cases_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_cases_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_cases_smoothed_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_deaths' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_deaths' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_deaths_smoothed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_deaths_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_deaths_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_deaths_smoothed_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'excess_mortality' AS column_name, count(*) AS rows, count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'excess_mortality_cumulative' AS column_name, count(*) AS rows, count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'excess_mortality_cumulative_absolute' AS column_name, count(*) AS rows, count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'excess_mortality_cumulative_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'hosp_patients' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'hosp_patients_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'weekly_hosp_admissions' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'weekly_hosp_admissions_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'icu_patients' AS column_name, count(*) AS rows, count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'icu_patients_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'weekly_icu_admissions' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'weekly_icu_admissions_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'stringency_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'reproduction_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_tests' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_tests' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_tests_per_thousand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_tests_per_thousand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_tests_smoothed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_tests_smoothed_per_thousand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'positive_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'tests_per_case' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_vaccinations' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'people_vaccinated' AS column_name, count(*) AS rows, count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'people_fully_vaccinated' AS column_name, count(*) AS rows, count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_boosters' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_vaccinations' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_vaccinations_smoothed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_vaccinations_per_hundred' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'people_vaccinated_per_hundred' AS column_name, count(*) AS rows, count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'people_fully_vaccinated_per_hundred' AS column_name, count(*) AS rows, count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'total_boosters_per_hundred' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_vaccinations_smoothed_per_million' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_people_vaccinated_smoothed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
UNION ALL
SELECT country, 'new_people_vaccinated_smoothed_per_hundred' AS column_name, count(*) AS rows, count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) AS null_count, CASE WHEN count(*) = 0 THEN NULL WHEN (count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) > 0.5 THEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 WHEN (count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100) - floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) < 0.5 THEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) WHEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) % 2 = 0 THEN floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) ELSE floor((count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) / CAST(count(*) AS DOUBLE) * 100 * 100)) + 1 END / 100 AS null_pct FROM country_days GROUP BY country
