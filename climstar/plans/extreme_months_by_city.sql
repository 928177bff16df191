WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
hot AS (SELECT city_id, dt, avg_temp FROM series
        QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY avg_temp DESC, dt) = 1),
cold AS (SELECT city_id, dt, avg_temp FROM series
         QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY avg_temp ASC, dt) = 1)
SELECT h.city_id, h.dt AS hottest_dt, h.avg_temp AS hottest_temp, c.dt AS coldest_dt, c.avg_temp AS coldest_temp
FROM hot h JOIN cold c ON h.city_id = c.city_id
