WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
means AS (
    SELECT s.city_id, cs.city, cs.country, CAST(sum(CAST(round((CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END) * 1000) AS BIGINT)) AS DOUBLE) / count(CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END) AS m, CASE WHEN count(CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END) * 1000) AS BIGINT))) + count(CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END)) // (2 * count(CASE WHEN s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp) THEN s.avg_temp END))) AS DOUBLE) / 1000 END AS mean_temp
    FROM series s JOIN city_sites cs ON s.city_id = cs.city_id
    WHERE cs.country IS NOT NULL
    GROUP BY s.city_id, cs.city, cs.country
)
SELECT country, city_id, city, mean_temp FROM means
QUALIFY row_number() OVER (PARTITION BY country ORDER BY m DESC, city_id) = 1
