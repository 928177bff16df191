WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
)
SELECT a.city_id, a.dt, CAST(count(*) AS INTEGER) AS months, avg(b.avg_temp) AS mean_12m
FROM series a JOIN series b
  ON a.city_id = b.city_id AND b.dt BETWEEN a.dt - INTERVAL 11 MONTH AND a.dt
GROUP BY a.city_id, a.dt
