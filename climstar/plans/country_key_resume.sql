-- Run 1: cities and the earliest country extraction, numbered in binary order;
-- run 2: names first seen in the whole feed continue the counter.
WITH first_at AS (SELECT min(ingested_at) AS t FROM country_temps),
run1 AS (
    SELECT country FROM city_sites WHERE country IS NOT NULL
    UNION SELECT country FROM country_temps WHERE country IS NOT NULL AND ingested_at = (SELECT t FROM first_at)
),
ids1 AS (SELECT country, row_number() OVER (ORDER BY country) - 1 AS country_id FROM run1),
run2 AS (SELECT DISTINCT country FROM country_temps WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM run1)),
ids2 AS (SELECT country, (SELECT count(*) FROM run1) + row_number() OVER (ORDER BY country) - 1 AS country_id FROM run2)
SELECT country, country_id, true AS first_run FROM ids1
UNION ALL
SELECT country, country_id, false AS first_run FROM ids2
