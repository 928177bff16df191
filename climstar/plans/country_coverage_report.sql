-- Coverage of every exact country spelling in the country feed.
SELECT country, country IN (SELECT country FROM country_names WHERE country IS NOT NULL) AS in_lookup,
       min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS months,
       count(DISTINCT CASE WHEN avg_temp IS NOT NULL AND NOT isnan(avg_temp) THEN dt END) AS with_temp,
       CAST(datediff('month', min(dt), max(dt)) + 1 AS BIGINT) AS span_months
FROM country_temps WHERE country IS NOT NULL GROUP BY country
