WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
clim AS (
    SELECT city_id, CAST(month(dt) AS INTEGER) AS month, avg(avg_temp) AS baseline_temp, count(*) AS years
    FROM series WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY city_id, month(dt)
),
anom AS (
    SELECT s.city_id, s.dt, s.avg_temp, s.avg_temp - c.baseline_temp AS anomaly
    FROM series s JOIN clim c ON s.city_id = c.city_id AND month(s.dt) = c.month
)
SELECT city_id, dt, avg_temp, anomaly FROM anom
