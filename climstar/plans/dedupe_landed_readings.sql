-- One row per row_index with the values and time of its earliest landing.
SELECT row_index, dt, avg_temp, avg_temp_unc, city_id, ingested_at
FROM city_temps
QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
