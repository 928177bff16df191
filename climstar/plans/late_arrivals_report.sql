-- Rows whose month is not after the latest month of the same city landed by earlier extractions.
WITH firsts AS (
    SELECT row_index, city_id, dt, ingested_at FROM city_temps WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at) = 1
),
city_batch_max AS (
    SELECT city_id, ingested_at, max(dt) AS mdt FROM city_temps WHERE city_id IS NOT NULL GROUP BY city_id, ingested_at
)
SELECT f.row_index, f.city_id, f.dt, f.ingested_at, p.prior_max_dt
FROM firsts f JOIN (
    SELECT a.row_index, max(b.mdt) AS prior_max_dt
    FROM firsts a JOIN city_batch_max b ON a.city_id = b.city_id AND b.ingested_at < a.ingested_at
    GROUP BY a.row_index
) p ON f.row_index = p.row_index
WHERE f.dt <= p.prior_max_dt
