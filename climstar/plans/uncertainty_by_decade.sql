WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
)
SELECT CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, avg(avg_temp_unc) AS mean_unc,
       max(avg_temp_unc) AS max_unc, count(*) AS readings
FROM series WHERE avg_temp_unc IS NOT NULL AND NOT isnan(avg_temp_unc)
GROUP BY floor(year(dt) / 10)
