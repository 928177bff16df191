WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
country_series AS (
    SELECT country, dt, avg_temp AS country_temp
    FROM country_temps
    WHERE country IS NOT NULL AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY country, dt ORDER BY row_index DESC) = 1
),
gap AS (
    SELECT s.city_id, s.dt, s.avg_temp AS city_temp, c.country_temp, s.avg_temp - c.country_temp AS gap
    FROM series s JOIN city_sites cs ON s.city_id = cs.city_id
    JOIN country_series c ON c.country = cs.country AND c.dt = s.dt
)
SELECT city_id, dt, city_temp, country_temp, gap FROM gap
