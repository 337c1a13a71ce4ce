SELECT CAST(1 AS INTEGER) AS position, 'country' AS column_name, 'string' AS data_type, count(*) - count(*) FILTER (WHERE country IS NULL) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'date' AS column_name, 'string' AS data_type, count(*) - count(*) FILTER (WHERE date IS NULL) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'total_cases' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_cases IS NULL OR isnan(total_cases)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'new_cases' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'new_cases_smoothed' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'total_cases_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'new_cases_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'new_cases_smoothed_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'total_deaths' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_deaths IS NULL OR isnan(total_deaths)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'new_deaths' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_deaths IS NULL OR isnan(new_deaths)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'new_deaths_smoothed' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'total_deaths_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'new_deaths_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'new_deaths_smoothed_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'excess_mortality' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE excess_mortality IS NULL OR isnan(excess_mortality)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'excess_mortality_cumulative' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE excess_mortality_cumulative IS NULL OR isnan(excess_mortality_cumulative)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'excess_mortality_cumulative_absolute' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE excess_mortality_cumulative_absolute IS NULL OR isnan(excess_mortality_cumulative_absolute)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'excess_mortality_cumulative_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE excess_mortality_cumulative_per_million IS NULL OR isnan(excess_mortality_cumulative_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'hosp_patients' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE hosp_patients IS NULL OR isnan(hosp_patients)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'hosp_patients_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'weekly_hosp_admissions' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'weekly_hosp_admissions_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'icu_patients' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE icu_patients IS NULL OR isnan(icu_patients)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'icu_patients_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(25 AS INTEGER) AS position, 'weekly_icu_admissions' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(26 AS INTEGER) AS position, 'weekly_icu_admissions_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(27 AS INTEGER) AS position, 'stringency_index' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(28 AS INTEGER) AS position, 'reproduction_rate' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(29 AS INTEGER) AS position, 'total_tests' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_tests IS NULL OR isnan(total_tests)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(30 AS INTEGER) AS position, 'new_tests' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_tests IS NULL OR isnan(new_tests)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(31 AS INTEGER) AS position, 'total_tests_per_thousand' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(32 AS INTEGER) AS position, 'new_tests_per_thousand' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(33 AS INTEGER) AS position, 'new_tests_smoothed' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_tests_smoothed IS NULL OR isnan(new_tests_smoothed)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(34 AS INTEGER) AS position, 'new_tests_smoothed_per_thousand' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(35 AS INTEGER) AS position, 'positive_rate' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(36 AS INTEGER) AS position, 'tests_per_case' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(37 AS INTEGER) AS position, 'total_vaccinations' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_vaccinations IS NULL OR isnan(total_vaccinations)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(38 AS INTEGER) AS position, 'people_vaccinated' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(39 AS INTEGER) AS position, 'people_fully_vaccinated' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE people_fully_vaccinated IS NULL OR isnan(people_fully_vaccinated)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(40 AS INTEGER) AS position, 'total_boosters' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_boosters IS NULL OR isnan(total_boosters)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(41 AS INTEGER) AS position, 'new_vaccinations' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_vaccinations IS NULL OR isnan(new_vaccinations)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(42 AS INTEGER) AS position, 'new_vaccinations_smoothed' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL OR isnan(new_vaccinations_smoothed)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(43 AS INTEGER) AS position, 'total_vaccinations_per_hundred' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(44 AS INTEGER) AS position, 'people_vaccinated_per_hundred' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(45 AS INTEGER) AS position, 'people_fully_vaccinated_per_hundred' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(46 AS INTEGER) AS position, 'total_boosters_per_hundred' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE total_boosters_per_hundred IS NULL OR isnan(total_boosters_per_hundred)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(47 AS INTEGER) AS position, 'new_vaccinations_smoothed_per_million' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL OR isnan(new_vaccinations_smoothed_per_million)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(48 AS INTEGER) AS position, 'new_people_vaccinated_smoothed' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_people_vaccinated_smoothed IS NULL OR isnan(new_people_vaccinated_smoothed)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(49 AS INTEGER) AS position, 'new_people_vaccinated_smoothed_per_hundred' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE new_people_vaccinated_smoothed_per_hundred IS NULL OR isnan(new_people_vaccinated_smoothed_per_hundred)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(50 AS INTEGER) AS position, 'code' AS column_name, 'string' AS data_type, count(*) - count(*) FILTER (WHERE code IS NULL) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(51 AS INTEGER) AS position, 'continent' AS column_name, 'string' AS data_type, count(*) - count(*) FILTER (WHERE continent IS NULL) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(52 AS INTEGER) AS position, 'population' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE population IS NULL OR isnan(population)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(53 AS INTEGER) AS position, 'population_density' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE population_density IS NULL OR isnan(population_density)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(54 AS INTEGER) AS position, 'median_age' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE median_age IS NULL OR isnan(median_age)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(55 AS INTEGER) AS position, 'life_expectancy' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE life_expectancy IS NULL OR isnan(life_expectancy)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(56 AS INTEGER) AS position, 'gdp_per_capita' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE gdp_per_capita IS NULL OR isnan(gdp_per_capita)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(57 AS INTEGER) AS position, 'extreme_poverty' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE extreme_poverty IS NULL OR isnan(extreme_poverty)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(58 AS INTEGER) AS position, 'diabetes_prevalence' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE diabetes_prevalence IS NULL OR isnan(diabetes_prevalence)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(59 AS INTEGER) AS position, 'handwashing_facilities' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE handwashing_facilities IS NULL OR isnan(handwashing_facilities)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(60 AS INTEGER) AS position, 'hospital_beds_per_thousand' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand)) AS non_null_count FROM country_days
UNION ALL
SELECT CAST(61 AS INTEGER) AS position, 'human_development_index' AS column_name, 'double' AS data_type, count(*) - count(*) FILTER (WHERE human_development_index IS NULL OR isnan(human_development_index)) AS non_null_count FROM country_days
