-- Every extraction cleaned as its own batch (rows above the earlier extractions' mark).
WITH per AS (SELECT ingested_at, max(row_index) AS m FROM city_temps GROUP BY ingested_at),
lows AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low FROM per),
batch AS (
    SELECT t.ingested_at AS batch_at, t.row_index, t.city_id, t.dt, t.avg_temp, t.avg_temp_unc
    FROM city_temps t JOIN lows l ON t.ingested_at = l.ingested_at
    WHERE (l.low IS NULL OR t.row_index > l.low) AND t.city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.row_index ORDER BY t.ingested_at) = 1
),
stats AS (
    SELECT batch_at, city_id, bool_or(isnan(avg_temp)) AS has_nan,
           sum(CAST(round(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END * 1000) AS BIGINT)) AS s,
           count(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END) AS n
    FROM batch GROUP BY batch_at, city_id
),
filled AS (
    SELECT b.batch_at, b.row_index, b.city_id, b.dt,
           CASE WHEN b.avg_temp IS NOT NULL THEN b.avg_temp
                WHEN st.has_nan THEN CAST('NaN' AS DOUBLE)
                WHEN st.n > 0 THEN CAST(sign(st.s) * ((2 * abs(st.s) + st.n) // (2 * st.n)) AS DOUBLE) / 1000
           END AS t,
           CASE WHEN b.avg_temp_unc IS NULL OR isnan(b.avg_temp_unc) THEN 0.0 ELSE b.avg_temp_unc END AS u
    FROM batch b JOIN stats st ON b.batch_at = st.batch_at AND b.city_id = st.city_id
)
SELECT batch_at, row_index, city_id, dt,
       CASE WHEN isnan(t) THEN t ELSE CAST(round(CAST(t AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS avg_temp,
       CAST(round(CAST(u AS DECIMAL(38, 9)), 3) AS DOUBLE) AS avg_temp_unc
FROM filled
