-- First landings with a usable temperature, kept unless dated before the
-- latest month of earlier extractions minus 24 months; yearly means per city.
WITH ex AS (SELECT ingested_at, max(dt) AS mdt FROM city_temps GROUP BY ingested_at),
wm AS (SELECT ingested_at,
              max(mdt) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 MONTH AS watermark
       FROM ex),
firsts AS (
    SELECT t.* FROM city_temps t
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
),
kept AS (
    SELECT f.city_id, f.dt, f.avg_temp FROM firsts f JOIN wm ON f.ingested_at = wm.ingested_at
    WHERE (wm.watermark IS NULL OR f.dt >= wm.watermark)
      AND f.city_id IS NOT NULL AND f.avg_temp IS NOT NULL AND NOT isnan(f.avg_temp)
)
SELECT city_id, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS mean_temp, count(*) AS readings
FROM kept GROUP BY city_id, year(dt)
