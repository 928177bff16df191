-- Quality figures of each extraction of the city feed.
WITH first_landing AS (SELECT row_index, min(ingested_at) AS first_at FROM city_temps GROUP BY row_index),
city_batch_max AS (
    SELECT city_id, ingested_at, max(dt) AS mdt FROM city_temps WHERE city_id IS NOT NULL GROUP BY city_id, ingested_at
),
prior AS (
    SELECT a.city_id, a.ingested_at, max(b.mdt) AS prior_max_dt
    FROM city_batch_max a LEFT JOIN city_batch_max b ON a.city_id = b.city_id AND b.ingested_at < a.ingested_at
    GROUP BY a.city_id, a.ingested_at
),
pairs AS (
    SELECT DISTINCT ON (t.ingested_at, t.row_index) t.ingested_at, t.row_index, t.dt, t.city_id
    FROM city_temps t
),
flags AS (
    SELECT p.ingested_at, p.row_index, f.first_at < p.ingested_at AS relanded,
           (f.first_at = p.ingested_at AND pr.prior_max_dt IS NOT NULL AND p.dt <= pr.prior_max_dt) AS late
    FROM pairs p JOIN first_landing f ON p.row_index = f.row_index
    LEFT JOIN prior pr ON pr.city_id = p.city_id AND pr.ingested_at = p.ingested_at
),
idx AS (
    SELECT ingested_at, count(*) AS distinct_rows, count(*) FILTER (WHERE relanded) AS relanded,
           count(*) FILTER (WHERE late) AS late
    FROM flags GROUP BY ingested_at
),
rowstats AS (
    SELECT ingested_at, count(*) AS rows, count(*) FILTER (WHERE avg_temp IS NULL) AS null_temp,
           count(*) FILTER (WHERE isnan(avg_temp)) AS nan_temp, count(*) FILTER (WHERE city_id IS NULL) AS null_city,
           count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_sites WHERE city_id IS NOT NULL)) AS unknown_city,
           min(row_index) AS min_index, max(row_index) AS max_index
    FROM city_temps GROUP BY ingested_at
)
SELECT r.ingested_at, r.rows, i.distinct_rows, i.relanded, r.null_temp, r.nan_temp, r.null_city, r.unknown_city,
       i.late, r.min_index, r.max_index
FROM rowstats r JOIN idx i ON r.ingested_at = i.ingested_at
