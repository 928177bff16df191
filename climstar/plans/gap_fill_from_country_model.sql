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
),
fit AS (
    SELECT city_id, regr_slope(city_temp, country_temp) AS b, regr_intercept(city_temp, country_temp) AS a
    FROM gap GROUP BY city_id HAVING count(*) >= 24 AND var_pop(country_temp) > 0
),
span AS (SELECT city_id, min(dt) AS first_dt, max(dt) AS last_dt FROM series GROUP BY city_id),
months AS (
    SELECT city_id, CAST(unnest(generate_series(first_dt, last_dt, INTERVAL 1 MONTH)) AS TIMESTAMP) AS dt
    FROM span WHERE city_id IN (SELECT city_id FROM fit)
),
missing AS (SELECT m.city_id, m.dt FROM months m ANTI JOIN series s ON m.city_id = s.city_id AND m.dt = s.dt)
SELECT m.city_id, m.dt, f.a + f.b * c.country_temp AS filled_temp
FROM missing m JOIN city_sites cs ON m.city_id = cs.city_id
JOIN country_series c ON c.country = cs.country AND c.dt = m.dt
JOIN fit f ON f.city_id = m.city_id
