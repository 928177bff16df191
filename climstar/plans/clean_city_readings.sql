-- Whole city feed as one batch: zero missing uncertainty, fill a missing
-- temperature with its city's exact batch mean, round half away from zero.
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
