-- Country rows with the global row of their month (or global alone), then with
-- every city row of the same month and country; unmatched city rows alone.
WITH c_city AS (SELECT * FROM (
WITH first_landings AS (
    SELECT row_index, city_id, dt, avg_temp, avg_temp_unc
    FROM city_temps
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
),
batch AS (SELECT * FROM first_landings WHERE city_id IS NOT NULL),
stats AS (
    SELECT city_id,
           bool_or(isnan(avg_temp)) AS has_nan,
           sum(CAST(round(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END * 1000) AS BIGINT)) AS s,
           count(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END) AS n
    FROM batch GROUP BY city_id
),
filled AS (
    SELECT b.row_index, b.city_id, b.dt,
           CASE WHEN b.avg_temp IS NOT NULL THEN b.avg_temp
                WHEN st.has_nan THEN CAST('NaN' AS DOUBLE)
                WHEN st.n > 0 THEN CAST(sign(st.s) * ((2 * abs(st.s) + st.n) // (2 * st.n)) AS DOUBLE) / 1000
           END AS t,
           CASE WHEN b.avg_temp_unc IS NULL OR isnan(b.avg_temp_unc) THEN 0.0 ELSE b.avg_temp_unc END AS u
    FROM batch b JOIN stats st ON b.city_id = st.city_id
)
SELECT row_index, city_id, dt,
       CASE WHEN isnan(t) THEN t ELSE CAST(round(CAST(t AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS avg_temp,
       CAST(round(CAST(u AS DECIMAL(38, 9)), 3) AS DOUBLE) AS avg_temp_unc
FROM filled
)),
c_country AS (SELECT * FROM (
WITH first_landings AS (
    SELECT row_index, country, dt, avg_temp, avg_temp_unc
    FROM country_temps
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
),
batch AS (SELECT * FROM first_landings WHERE country IS NOT NULL),
stats AS (
    SELECT country,
           bool_or(isnan(avg_temp)) AS has_nan,
           sum(CAST(round(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END * 1000) AS BIGINT)) AS s,
           count(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END) AS n
    FROM batch GROUP BY country
),
filled AS (
    SELECT b.row_index, b.country, b.dt,
           CASE WHEN b.avg_temp IS NOT NULL THEN b.avg_temp
                WHEN st.has_nan THEN CAST('NaN' AS DOUBLE)
                WHEN st.n > 0 THEN CAST(sign(st.s) * ((2 * abs(st.s) + st.n) // (2 * st.n)) AS DOUBLE) / 1000
           END AS t,
           CASE WHEN b.avg_temp_unc IS NULL OR isnan(b.avg_temp_unc) THEN 0.0 ELSE b.avg_temp_unc END AS u
    FROM batch b JOIN stats st ON b.country = st.country
)
SELECT row_index, country, dt,
       CASE WHEN isnan(t) THEN t ELSE CAST(round(CAST(t AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS avg_temp,
       CAST(round(CAST(u AS DECIMAL(38, 9)), 3) AS DOUBLE) AS avg_temp_unc
FROM filled
)),
c_sites AS (SELECT * FROM (
SELECT city_id, city, country,
       CASE WHEN right(latitude, 1) IN ('N', 'E') THEN left(latitude, length(latitude) - 1)
                WHEN right(latitude, 1) IN ('S', 'W') THEN '-' || left(latitude, length(latitude) - 1) END AS latitude,
       CASE WHEN right(longitude, 1) IN ('N', 'E') THEN left(longitude, length(longitude) - 1)
                WHEN right(longitude, 1) IN ('S', 'W') THEN '-' || left(longitude, length(longitude) - 1) END AS longitude
FROM city_sites
)),
names AS (
    SELECT country FROM c_sites WHERE country IS NOT NULL
    UNION SELECT country FROM c_country WHERE country IS NOT NULL
),
ids AS (SELECT country, row_number() OVER (ORDER BY country) - 1 AS country_id FROM names),
city_rows AS (
    SELECT r.city_id, r.row_index AS city_detail_id, r.avg_temp, r.avg_temp_unc, i.country_id, r.dt
    FROM c_city r JOIN c_sites s ON r.city_id = s.city_id
    LEFT JOIN ids i ON i.country = s.country
),
c_global AS (SELECT * FROM (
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
)
SELECT dt, land_avg, land_avg_unc, land_max, land_max_unc, land_min, land_min_unc, land_ocean_avg, land_ocean_avg_unc FROM gclean
)),
g AS (SELECT dt, row_number() OVER (ORDER BY dt) - 1 AS global_detail_id FROM c_global),
cr AS (SELECT c.dt, i.country_id, c.row_index AS country_detail_id FROM c_country c JOIN ids i ON c.country = i.country),
aligned AS (
    SELECT coalesce(cr.dt, g.dt) AS dt, cr.country_id, cr.country_detail_id, g.global_detail_id
    FROM cr FULL OUTER JOIN g ON cr.dt = g.dt
)
SELECT coalesce(a.dt, c.dt) AS dt, a.country_detail_id, a.global_detail_id, c.city_detail_id
FROM aligned a FULL OUTER JOIN city_rows c ON a.dt = c.dt AND a.country_id = c.country_id
