-- Latest usable reading of each country spelling and month against its 1951-1980 calendar-month mean.
WITH series AS (
    SELECT country, dt, avg_temp
    FROM country_temps
    WHERE country IS NOT NULL AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY country, dt ORDER BY row_index DESC, ingested_at) = 1
),
base AS (
    SELECT country, month(dt) AS month, avg(avg_temp) AS baseline
    FROM series WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY ALL
)
SELECT s.country, s.dt, s.avg_temp, s.avg_temp - b.baseline AS anomaly
FROM series s JOIN base b ON s.country = b.country AND month(s.dt) = b.month
