SELECT DISTINCT country FROM country_days
WHERE country IS NULL
   OR country NOT IN (SELECT country FROM watch_lists WHERE list_name = 'pair_default')
