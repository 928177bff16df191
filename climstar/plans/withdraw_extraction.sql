WITH times AS (
    SELECT ingested_at FROM (SELECT DISTINCT ingested_at FROM city_temps) ORDER BY ingested_at DESC LIMIT 1 OFFSET 1
), usable AS (
    SELECT city_id, dt, avg_temp, avg_temp_unc, row_index, ingested_at
    FROM city_temps
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
), before AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
), after AS (
    SELECT * FROM usable WHERE ingested_at NOT IN (SELECT ingested_at FROM times)
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY row_index DESC, ingested_at) = 1
)
SELECT b.city_id, b.dt, b.row_index AS old_row_index, b.avg_temp AS old_temp,
       a.row_index AS new_row_index, a.avg_temp AS new_temp
FROM before b LEFT JOIN after a ON a.city_id = b.city_id AND a.dt = b.dt
WHERE (b.row_index, b.avg_temp, b.avg_temp_unc) IS DISTINCT FROM (a.row_index, a.avg_temp, a.avg_temp_unc)
