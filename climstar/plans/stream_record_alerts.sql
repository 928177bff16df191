WITH firsts AS (
    SELECT DISTINCT row_index, city_id, dt, avg_temp, ingested_at FROM city_temps
    QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY row_index)
), counted AS (
    SELECT *, month(dt) AS m FROM firsts
    WHERE city_id IN (SELECT city_id FROM city_sites) AND avg_temp IS NOT NULL AND NOT isnan(avg_temp)
), standing AS (
    SELECT n.row_index, n.city_id, n.dt, n.avg_temp, n.ingested_at,
           max(o.avg_temp) AS record_temp, arg_max(o.dt, (o.avg_temp, -epoch(o.dt))) AS record_dt
    FROM counted n JOIN counted o ON o.city_id = n.city_id AND o.m = n.m AND o.ingested_at < n.ingested_at
    GROUP BY ALL
)
SELECT * FROM standing WHERE avg_temp > record_temp
