-- The yearly means published after every extraction, compared with those after the one before.
WITH extractions AS (SELECT ingested_at AS landed, row_number() OVER (ORDER BY ingested_at) AS k
                     FROM (SELECT DISTINCT ingested_at FROM city_temps)),
current_table AS (
    SELECT e.k, e.landed, c.city_id, c.dt, c.avg_temp
    FROM extractions e JOIN city_temps c ON c.ingested_at <= e.landed
    WHERE c.city_id IN (SELECT city_id FROM city_sites) AND c.avg_temp IS NOT NULL AND NOT isnan(c.avg_temp)
    QUALIFY row_number() OVER (PARTITION BY e.k, c.city_id, c.dt ORDER BY c.row_index DESC, c.ingested_at) = 1
),
sums AS (
    SELECT k, landed, city_id, CAST(year(dt) AS INTEGER) AS year, count(*) AS n,
           sum(CAST(round(avg_temp * 1000) AS BIGINT)) AS s
    FROM current_table GROUP BY ALL
),
means AS (SELECT *, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 1000 AS mean FROM sums)
SELECT a.landed AS ingested_at, a.city_id, a.year, b.mean AS old_mean, a.mean AS new_mean,
       b.n AS old_readings, a.n AS new_readings
FROM means a JOIN means b ON a.k = b.k + 1 AND a.city_id = b.city_id AND a.year = b.year
WHERE a.mean <> b.mean
