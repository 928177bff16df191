-- City names used in at least two countries.
WITH pairs AS (SELECT DISTINCT city, country FROM city_sites WHERE city IS NOT NULL AND country IS NOT NULL)
SELECT city, count(*) AS countries, list_sort(list(country)) AS country_list
FROM pairs GROUP BY city HAVING count(*) >= 2
