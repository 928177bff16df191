-- Readings whose city is NULL or unknown, per city id.
WITH rows_once AS (
    SELECT row_index, city_id, dt FROM city_temps
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
)
SELECT city_id, count(*) AS readings, min(dt) AS first_dt, max(dt) AS last_dt
FROM rows_once
WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_sites WHERE city_id IS NOT NULL)
GROUP BY city_id
