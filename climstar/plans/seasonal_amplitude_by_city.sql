WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
mm AS (SELECT city_id, month(dt) AS month, avg(avg_temp) AS m FROM series GROUP BY city_id, month(dt)),
full_cities AS (SELECT city_id FROM mm GROUP BY city_id HAVING count(*) = 12),
warm AS (SELECT city_id, month, m FROM mm WHERE city_id IN (SELECT city_id FROM full_cities)
         QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY m DESC, month) = 1),
cold AS (SELECT city_id, month, m FROM mm WHERE city_id IN (SELECT city_id FROM full_cities)
         QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY m ASC, month) = 1)
SELECT w.city_id, CAST(w.month AS INTEGER) AS warmest_month, CAST(c.month AS INTEGER) AS coldest_month,
       w.m - c.m AS amplitude
FROM warm w JOIN cold c ON w.city_id = c.city_id
