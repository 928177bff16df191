-- Connected components of cities linked within 300 km, by recursive reachability.
WITH RECURSIVE pts AS (
    SELECT city_id,
           TRY_CAST(CASE WHEN right(latitude, 1) IN ('N', 'E') THEN left(latitude, length(latitude) - 1)
                         WHEN right(latitude, 1) IN ('S', 'W') THEN '-' || left(latitude, length(latitude) - 1)
                    END AS DOUBLE) AS lat,
           TRY_CAST(CASE WHEN right(longitude, 1) IN ('N', 'E') THEN left(longitude, length(longitude) - 1)
                         WHEN right(longitude, 1) IN ('S', 'W') THEN '-' || left(longitude, length(longitude) - 1)
                    END AS DOUBLE) AS lon
    FROM city_sites
),
valid AS (SELECT * FROM pts WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
          AND NOT isnan(lat) AND NOT isnan(lon)),
dist AS (
    SELECT a.city_id AS city_id_a, b.city_id AS city_id_b,
           2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS distance_km
    FROM valid a JOIN valid b ON a.city_id < b.city_id
),
near AS (SELECT * FROM dist WHERE distance_km <= 300),
edges AS (SELECT city_id_a AS s, city_id_b AS d FROM near UNION SELECT city_id_b, city_id_a FROM near
          UNION SELECT city_id, city_id FROM valid),
reach(s, d) AS (
    SELECT s, d FROM edges
    UNION
    SELECT r.s, e.d FROM reach r JOIN edges e ON r.d = e.s
),
comp AS (SELECT s AS city_id, min(d) AS component_id FROM reach GROUP BY s)
SELECT city_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp
