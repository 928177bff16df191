WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
complete AS (
    SELECT city_id, year(dt) AS year, avg(avg_temp) AS annual_mean
    FROM series WHERE year(dt) >= 1900 GROUP BY city_id, year(dt) HAVING count(*) = 12
),
fit AS (
    SELECT city_id, CAST(count(*) AS INTEGER) AS years, regr_slope(annual_mean, year) AS b,
           regr_intercept(annual_mean, year) AS a, avg(annual_mean) AS mean_temp
    FROM complete GROUP BY city_id HAVING count(*) >= 10
)
SELECT f.city_id, CAST(y.year AS INTEGER) AS year, f.a + f.b * y.year AS predicted
FROM fit f CROSS JOIN (SELECT range AS year FROM range(2020, 2025)) y
