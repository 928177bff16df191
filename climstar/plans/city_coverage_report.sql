-- Coverage of every city id in the landed feed.
WITH r AS (SELECT * FROM city_temps WHERE city_id IS NOT NULL)
SELECT city_id, city_id IN (SELECT city_id FROM city_sites WHERE city_id IS NOT NULL) AS known,
       min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS months,
       count(DISTINCT CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN dt END) AS with_temp,
       CAST(datediff('month', min(dt), max(dt)) + 1 AS BIGINT) AS span_months
FROM r GROUP BY city_id
