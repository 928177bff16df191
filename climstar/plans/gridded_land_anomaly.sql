-- City anomalies averaged by 5-degree cell, then over cells weighted by the cosine of their middle latitude.
WITH city_anom AS (SELECT * FROM (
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
)),
global_anom AS (SELECT * FROM (
WITH gbatch AS (
    SELECT dt, land_avg, land_avg_unc, land_max, land_max_unc, land_min, land_min_unc, land_ocean_avg, land_ocean_avg_unc
    FROM global_temps
    QUALIFY row_number() OVER (PARTITION BY dt ORDER BY ingested_at, land_avg NULLS FIRST, land_avg_unc NULLS FIRST, land_max NULLS FIRST, land_max_unc NULLS FIRST, land_min NULLS FIRST, land_min_unc NULLS FIRST, land_ocean_avg NULLS FIRST, land_ocean_avg_unc NULLS FIRST) = 1
),
gmeans AS (
    SELECT CASE WHEN count(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END) * 1000) AS BIGINT))) + count(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END)) // (2 * count(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END))) AS DOUBLE) / 1000 END AS land_avg_mean,
           CASE WHEN count(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END) * 1000) AS BIGINT))) + count(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END)) // (2 * count(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END))) AS DOUBLE) / 1000 END AS land_max_mean,
           CASE WHEN count(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END) * 1000) AS BIGINT))) + count(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END)) // (2 * count(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END))) AS DOUBLE) / 1000 END AS land_min_mean,
           CASE WHEN count(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END) * 1000) AS BIGINT))) + count(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END)) // (2 * count(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END))) AS DOUBLE) / 1000 END AS land_ocean_avg_mean
    FROM gbatch
),
gclean AS (
    SELECT dt,
           CASE WHEN isnan(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg ELSE land_avg_mean END) THEN CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg ELSE land_avg_mean END ELSE CAST(round(CAST(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg ELSE land_avg_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_avg,
           CASE WHEN isnan(CASE WHEN land_avg_unc IS NOT NULL AND NOT isnan(land_avg_unc) THEN land_avg_unc ELSE 0.0 END) THEN CASE WHEN land_avg_unc IS NOT NULL AND NOT isnan(land_avg_unc) THEN land_avg_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_avg_unc IS NOT NULL AND NOT isnan(land_avg_unc) THEN land_avg_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_avg_unc,
           CASE WHEN isnan(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max ELSE land_max_mean END) THEN CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max ELSE land_max_mean END ELSE CAST(round(CAST(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max ELSE land_max_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_max,
           CASE WHEN isnan(CASE WHEN land_max_unc IS NOT NULL AND NOT isnan(land_max_unc) THEN land_max_unc ELSE 0.0 END) THEN CASE WHEN land_max_unc IS NOT NULL AND NOT isnan(land_max_unc) THEN land_max_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_max_unc IS NOT NULL AND NOT isnan(land_max_unc) THEN land_max_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_max_unc,
           CASE WHEN isnan(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min ELSE land_min_mean END) THEN CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min ELSE land_min_mean END ELSE CAST(round(CAST(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min ELSE land_min_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_min,
           CASE WHEN isnan(CASE WHEN land_min_unc IS NOT NULL AND NOT isnan(land_min_unc) THEN land_min_unc ELSE 0.0 END) THEN CASE WHEN land_min_unc IS NOT NULL AND NOT isnan(land_min_unc) THEN land_min_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_min_unc IS NOT NULL AND NOT isnan(land_min_unc) THEN land_min_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_min_unc,
           CASE WHEN isnan(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg ELSE land_ocean_avg_mean END) THEN CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg ELSE land_ocean_avg_mean END ELSE CAST(round(CAST(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg ELSE land_ocean_avg_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_ocean_avg,
           CASE WHEN isnan(CASE WHEN land_ocean_avg_unc IS NOT NULL AND NOT isnan(land_ocean_avg_unc) THEN land_ocean_avg_unc ELSE 0.0 END) THEN CASE WHEN land_ocean_avg_unc IS NOT NULL AND NOT isnan(land_ocean_avg_unc) THEN land_ocean_avg_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_ocean_avg_unc IS NOT NULL AND NOT isnan(land_ocean_avg_unc) THEN land_ocean_avg_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_ocean_avg_unc
    FROM gbatch CROSS JOIN gmeans
),
usable AS (SELECT dt, land_avg FROM gclean WHERE land_avg IS NOT NULL AND NOT isnan(land_avg)),
base AS (
    SELECT month(dt) AS month, avg(land_avg) AS baseline
    FROM usable WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY month(dt)
)
SELECT u.dt, u.land_avg, u.land_avg - b.baseline AS anomaly
FROM usable u LEFT JOIN base b ON month(u.dt) = b.month
)),
signed AS (SELECT * FROM (
SELECT city_id, city, country,
       CASE WHEN right(latitude, 1) IN ('N', 'E') THEN left(latitude, length(latitude) - 1)
                WHEN right(latitude, 1) IN ('S', 'W') THEN '-' || left(latitude, length(latitude) - 1) END AS latitude,
       CASE WHEN right(longitude, 1) IN ('N', 'E') THEN left(longitude, length(longitude) - 1)
                WHEN right(longitude, 1) IN ('S', 'W') THEN '-' || left(longitude, length(longitude) - 1) END AS longitude
FROM city_sites
)),
placed AS (
    SELECT city_id, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon FROM signed
),
cells AS (
    SELECT city_id, CASE WHEN lat = 90 THEN 85 ELSE 5 * floor(lat / 5) END AS cell_lat,
           CASE WHEN lon = 180 THEN -180 ELSE 5 * floor(lon / 5) END AS cell_lon
    FROM placed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
by_cell AS (
    SELECT dt, cell_lat, cell_lon, count(*) AS n, avg(anomaly) AS value
    FROM city_anom JOIN cells USING (city_id) GROUP BY ALL
),
by_month AS (
    SELECT dt, CAST(sum(n) AS BIGINT) AS cities, count(*) AS cells,
           sum(value * cos(radians(cell_lat + 2.5))) / sum(cos(radians(cell_lat + 2.5))) AS anomaly
    FROM by_cell GROUP BY dt
)
SELECT m.dt, m.cities, m.cells, m.anomaly, g.anomaly AS global_anomaly
FROM by_month m LEFT JOIN global_anom g ON m.dt = g.dt
