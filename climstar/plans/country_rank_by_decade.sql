-- Dense rank of countries within each decade by rounded mean, hottest first.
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
),
clean AS (
SELECT row_index, country, dt,
       CASE WHEN isnan(t) THEN t ELSE CAST(round(CAST(t AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS avg_temp,
       CAST(round(CAST(u AS DECIMAL(38, 9)), 3) AS DOUBLE) AS avg_temp_unc
FROM filled
),
decades AS (
    SELECT country, CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, CASE WHEN count(CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN avg_temp END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN avg_temp END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN avg_temp END) * 1000) AS BIGINT))) + count(CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN avg_temp END)) // (2 * count(CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN avg_temp END))) AS DOUBLE) / 1000 END AS mean_temp
    FROM clean GROUP BY country, floor(year(dt) / 10)
    HAVING count(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END) > 0
)
SELECT decade, country, mean_temp,
       CAST(dense_rank() OVER (PARTITION BY decade ORDER BY mean_temp DESC) AS INTEGER) AS rank
FROM decades
