-- Runs of unchanged coordinates per city in line order.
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
runs AS (
    SELECT city, country, latitude, longitude, line_no, dt,
           row_number() OVER (PARTITION BY city, country ORDER BY line_no)
           - row_number() OVER (PARTITION BY city, country, latitude, longitude ORDER BY line_no) AS grp
    FROM valid
),
versions AS (
    SELECT city, country, latitude, longitude, min(line_no) AS first_line,
           arg_min(dt, line_no) AS valid_from, arg_max(dt, line_no) AS valid_to, count(*) AS lines
    FROM runs GROUP BY city, country, latitude, longitude, grp
)
SELECT city, country, CAST(row_number() OVER (PARTITION BY city, country ORDER BY first_line) AS INTEGER) AS version,
       latitude, longitude, valid_from, valid_to, lines
FROM versions
