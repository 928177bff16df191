WITH series AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
),
flagged AS (
    SELECT city_id, year(dt) AS year,
           avg_temp > max(avg_temp) OVER (PARTITION BY city_id, month(dt) ORDER BY dt
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
    FROM series
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS records, count(DISTINCT city_id) AS cities
FROM flagged WHERE record GROUP BY year
