-- Runs of successive deliveries that hold a city unchanged.
WITH deliveries AS (
    SELECT delivered_at, row_number() OVER (ORDER BY delivered_at) AS k
    FROM (SELECT DISTINCT delivered_at FROM city_site_snapshots)
),
states AS (
    SELECT DISTINCT k, s.* FROM city_site_snapshots s JOIN deliveries d ON s.delivered_at = d.delivered_at
),
runs AS (
    SELECT *, k - row_number() OVER (PARTITION BY city_id, city, country, latitude, longitude ORDER BY k) AS run
    FROM states
),
versions AS (
    SELECT city_id, city, country, latitude, longitude, min(k) AS first_k, max(k) AS last_k
    FROM runs GROUP BY city_id, city, country, latitude, longitude, run
)
SELECT v.city_id, CAST(row_number() OVER (PARTITION BY v.city_id ORDER BY first_k) AS INTEGER) AS version,
       v.city, v.country, v.latitude, v.longitude, a.delivered_at AS valid_from, b.delivered_at AS valid_to,
       b.delivered_at IS NULL AS is_current
FROM versions v JOIN deliveries a ON a.k = v.first_k LEFT JOIN deliveries b ON b.k = v.last_k + 1
