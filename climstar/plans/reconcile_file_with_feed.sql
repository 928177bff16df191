-- Values of the raw city file and of the landed feed side by side, counted per city name.
WITH file_rows AS (SELECT * FROM (
WITH checked AS (
    SELECT line_no, dt, avg_temp, avg_temp_unc, city, country, latitude, longitude,
           (dt IS NOT NULL AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND TRY_STRPTIME(dt, '%Y-%m-%d') IS NOT NULL
            AND strftime(TRY_STRPTIME(dt, '%Y-%m-%d'), '%Y-%m-%d') = dt) AS dt_ok,
           (avg_temp IS NULL OR avg_temp = '' OR avg_temp = 'NaN' OR regexp_full_match(avg_temp, '-?[0-9]+(\.[0-9]+)?')) AS t_ok,
           (avg_temp_unc IS NULL OR avg_temp_unc = '' OR avg_temp_unc = 'NaN' OR regexp_full_match(avg_temp_unc, '-?[0-9]+(\.[0-9]+)?')) AS u_ok
    FROM city_obs
),
valid AS (
    SELECT line_no, CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS TIMESTAMP) AS dt,
           CASE WHEN avg_temp IS NULL OR avg_temp = '' THEN NULL WHEN avg_temp = 'NaN' THEN CAST('NaN' AS DOUBLE)
                ELSE CAST(avg_temp AS DOUBLE) END AS avg_temp,
           CASE WHEN avg_temp_unc IS NULL OR avg_temp_unc = '' THEN NULL WHEN avg_temp_unc = 'NaN' THEN CAST('NaN' AS DOUBLE)
                ELSE CAST(avg_temp_unc AS DOUBLE) END AS avg_temp_unc,
           NULLIF(city, '') AS city, NULLIF(country, '') AS country, latitude, longitude
    FROM checked WHERE dt_ok AND t_ok AND u_ok
),
cities AS (
    SELECT city, country, first_line, latitude, longitude,
           row_number() OVER (ORDER BY first_line) - 1 AS city_id
    FROM (SELECT city, country, line_no AS first_line, latitude, longitude FROM valid
          QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY line_no) = 1)
)
SELECT row_number() OVER (ORDER BY v.line_no) - 1 AS row_index, v.dt, v.avg_temp, v.avg_temp_unc,
       c.city_id, c.city, c.country, c.latitude, c.longitude
FROM valid v JOIN cities c ON v.city IS NOT DISTINCT FROM c.city AND v.country IS NOT DISTINCT FROM c.country
)),
feed_rows AS (SELECT * FROM (
WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
)
SELECT city_id, dt, avg_temp, avg_temp_unc, row_index FROM series
)),
file_side AS (
    SELECT city, country, dt, avg_temp FROM file_rows
    WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city, country, dt ORDER BY row_index DESC) = 1
),
feed_side AS (
    SELECT nullif(s.city, '') AS city, nullif(s.country, '') AS country, f.dt, f.avg_temp
    FROM feed_rows f JOIN city_sites s ON f.city_id = s.city_id
    QUALIFY row_number() OVER (PARTITION BY nullif(s.city, ''), nullif(s.country, ''), f.dt ORDER BY f.row_index DESC) = 1
),
months AS (
    SELECT CASE WHEN a.dt IS NULL THEN b.city ELSE a.city END AS city,
           CASE WHEN a.dt IS NULL THEN b.country ELSE a.country END AS country,
           a.avg_temp AS file_temp, b.avg_temp AS feed_temp
    FROM file_side a FULL OUTER JOIN feed_side b
      ON a.city IS NOT DISTINCT FROM b.city AND a.country IS NOT DISTINCT FROM b.country AND a.dt = b.dt
)
SELECT city, country, count(*) FILTER (feed_temp IS NULL) AS file_only,
       count(*) FILTER (file_temp IS NULL) AS feed_only,
       count(*) FILTER (file_temp IS NOT NULL AND feed_temp IS NOT NULL) AS on_both,
       count(*) FILTER (file_temp <> feed_temp) AS differing,
       avg(feed_temp - file_temp) AS mean_difference
FROM months GROUP BY city, country
