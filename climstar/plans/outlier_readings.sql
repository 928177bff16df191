WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
med AS (
    SELECT city_id, month(dt) AS month, median(avg_temp) AS med
    FROM series GROUP BY city_id, month(dt) HAVING count(*) >= 10
),
dev AS (
    SELECT s.city_id, s.dt, s.avg_temp, m.med, abs(s.avg_temp - m.med) AS d, m.month
    FROM series s JOIN med m ON s.city_id = m.city_id AND month(s.dt) = m.month
),
mad AS (SELECT city_id, month, median(d) AS mad FROM dev GROUP BY city_id, month),
scored AS (
    SELECT dev.city_id, dt, avg_temp, med, mad.mad, d,
           CASE WHEN mad.mad > 0 THEN d / (1.4826 * mad.mad) END AS score
    FROM dev JOIN mad ON dev.city_id = mad.city_id AND dev.month = mad.month
)
SELECT city_id, dt, avg_temp, med, mad, score FROM scored
WHERE (mad > 0 AND score > 5) OR (mad = 0 AND d > 0)
