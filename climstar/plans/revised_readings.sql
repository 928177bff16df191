-- City months delivered under several row numbers, with first and last temperature.
WITH rows_once AS (
    SELECT row_index, city_id, dt, avg_temp FROM city_temps
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
),
ranked AS (
    SELECT city_id, dt, avg_temp,
           count(*) OVER (PARTITION BY city_id, dt) AS versions,
           row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index) AS first_rank,
           row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC) AS last_rank
    FROM rows_once WHERE city_id IS NOT NULL
)
SELECT f.city_id, f.dt, f.versions, f.avg_temp AS first_temp, l.avg_temp AS last_temp
FROM ranked f JOIN ranked l ON f.city_id = l.city_id AND f.dt = l.dt AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2
