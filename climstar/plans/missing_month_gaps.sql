-- Runs of absent months inside each city's span.
WITH present AS (SELECT DISTINCT city_id, dt FROM city_temps WHERE city_id IS NOT NULL),
steps AS (SELECT city_id, dt, lead(dt) OVER (PARTITION BY city_id ORDER BY dt) AS next_dt FROM present)
SELECT city_id, dt + INTERVAL 1 MONTH AS gap_start, next_dt - INTERVAL 1 MONTH AS gap_end,
       CAST(datediff('month', dt, next_dt) - 1 AS INTEGER) AS months
FROM steps WHERE datediff('month', dt, next_dt) > 1
