-- Cleaned snapshot without the country column.
WITH c_sites AS (SELECT * FROM (
SELECT city_id, city, country,
       CASE WHEN right(latitude, 1) IN ('N', 'E') THEN left(latitude, length(latitude) - 1)
                WHEN right(latitude, 1) IN ('S', 'W') THEN '-' || left(latitude, length(latitude) - 1) END AS latitude,
       CASE WHEN right(longitude, 1) IN ('N', 'E') THEN left(longitude, length(longitude) - 1)
                WHEN right(longitude, 1) IN ('S', 'W') THEN '-' || left(longitude, length(longitude) - 1) END AS longitude
FROM city_sites
))
SELECT city, latitude, longitude, city_id FROM c_sites
