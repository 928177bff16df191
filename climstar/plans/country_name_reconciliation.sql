-- Every country spelling and where it occurs.
WITH names AS (
    SELECT country FROM city_sites WHERE country IS NOT NULL
    UNION SELECT country FROM country_temps WHERE country IS NOT NULL
    UNION SELECT country FROM country_names WHERE country IS NOT NULL
)
SELECT n.country,
       n.country IN (SELECT country FROM city_sites WHERE country IS NOT NULL) AS in_cities,
       n.country IN (SELECT country FROM country_temps WHERE country IS NOT NULL) AS in_readings,
       n.country IN (SELECT country FROM country_names WHERE country IS NOT NULL) AS in_lookup,
       (SELECT count(*) FROM country_names l WHERE l.country = n.country) AS lookup_entries,
       lower(trim(n.country)) AS folded
FROM names n
