WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
lat AS (
    SELECT city_id,
           TRY_CAST(CASE WHEN right(latitude, 1) IN ('N', 'E') THEN left(latitude, length(latitude) - 1)
                         WHEN right(latitude, 1) IN ('S', 'W') THEN '-' || left(latitude, length(latitude) - 1)
                    END AS DOUBLE) AS v
    FROM city_sites
),
bands AS (SELECT city_id, CAST(floor(v / 10) * 10 AS INTEGER) AS band FROM lat
          WHERE v IS NOT NULL AND NOT isnan(v) AND v BETWEEN -90 AND 90)
SELECT b.band, CAST(floor(year(s.dt) / 10) * 10 AS INTEGER) AS decade, avg(s.avg_temp) AS mean_temp,
       count(DISTINCT s.city_id) AS cities, count(*) AS readings
FROM series s JOIN bands b ON s.city_id = b.city_id
GROUP BY b.band, floor(year(s.dt) / 10)
