-- Cleaned readings of known cities with the id of the city's country.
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
)
SELECT city_id, city_detail_id, avg_temp, avg_temp_unc, country_id FROM city_rows
