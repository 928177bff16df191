-- Valid lines indexed by line order, with cities numbered by first valid line.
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
