-- First failing check of each faulty coordinate of the city snapshot.
WITH f AS (
    SELECT city_id, 'latitude' AS field, latitude AS value,
           CASE WHEN latitude IS NULL OR right(latitude, 1) NOT IN ('N', 'S', 'E', 'W') THEN 'ending'
                WHEN right(latitude, 1) IN ('E', 'W') THEN 'axis'
                WHEN NOT regexp_full_match(left(latitude, length(latitude) - 1), '[0-9]+(\.[0-9]+)?') THEN 'body'
                WHEN CAST(left(latitude, length(latitude) - 1) AS DOUBLE) > 90 THEN 'range' END AS fault
    FROM city_sites
    UNION ALL
    SELECT city_id, 'longitude' AS field, longitude AS value,
           CASE WHEN longitude IS NULL OR right(longitude, 1) NOT IN ('N', 'S', 'E', 'W') THEN 'ending'
                WHEN right(longitude, 1) IN ('N', 'S') THEN 'axis'
                WHEN NOT regexp_full_match(left(longitude, length(longitude) - 1), '[0-9]+(\.[0-9]+)?') THEN 'body'
                WHEN CAST(left(longitude, length(longitude) - 1) AS DOUBLE) > 180 THEN 'range' END AS fault
    FROM city_sites
)
SELECT city_id, field, value, fault FROM f WHERE fault IS NOT NULL
