-- Cleaned global months numbered from 0 in date order.
WITH c_global AS (SELECT * FROM (
WITH gbatch AS (
    SELECT dt, land_avg, land_avg_unc, land_max, land_max_unc, land_min, land_min_unc, land_ocean_avg, land_ocean_avg_unc
    FROM global_temps
    QUALIFY row_number() OVER (PARTITION BY dt ORDER BY ingested_at, land_avg NULLS FIRST, land_avg_unc NULLS FIRST, land_max NULLS FIRST, land_max_unc NULLS FIRST, land_min NULLS FIRST, land_min_unc NULLS FIRST, land_ocean_avg NULLS FIRST, land_ocean_avg_unc NULLS FIRST) = 1
),
gmeans AS (
    SELECT CASE WHEN count(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END) * 1000) AS BIGINT))) + count(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END)) // (2 * count(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg END))) AS DOUBLE) / 1000 END AS land_avg_mean,
           CASE WHEN count(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END) * 1000) AS BIGINT))) + count(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END)) // (2 * count(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max END))) AS DOUBLE) / 1000 END AS land_max_mean,
           CASE WHEN count(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END) * 1000) AS BIGINT))) + count(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END)) // (2 * count(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min END))) AS DOUBLE) / 1000 END AS land_min_mean,
           CASE WHEN count(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END) > 0 THEN CAST(sign(sum(CAST(round((CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END) * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round((CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END) * 1000) AS BIGINT))) + count(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END)) // (2 * count(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg END))) AS DOUBLE) / 1000 END AS land_ocean_avg_mean
    FROM gbatch
),
gclean AS (
    SELECT dt,
           CASE WHEN isnan(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg ELSE land_avg_mean END) THEN CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg ELSE land_avg_mean END ELSE CAST(round(CAST(CASE WHEN land_avg IS NOT NULL AND NOT isnan(land_avg) THEN land_avg ELSE land_avg_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_avg,
           CASE WHEN isnan(CASE WHEN land_avg_unc IS NOT NULL AND NOT isnan(land_avg_unc) THEN land_avg_unc ELSE 0.0 END) THEN CASE WHEN land_avg_unc IS NOT NULL AND NOT isnan(land_avg_unc) THEN land_avg_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_avg_unc IS NOT NULL AND NOT isnan(land_avg_unc) THEN land_avg_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_avg_unc,
           CASE WHEN isnan(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max ELSE land_max_mean END) THEN CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max ELSE land_max_mean END ELSE CAST(round(CAST(CASE WHEN land_max IS NOT NULL AND NOT isnan(land_max) THEN land_max ELSE land_max_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_max,
           CASE WHEN isnan(CASE WHEN land_max_unc IS NOT NULL AND NOT isnan(land_max_unc) THEN land_max_unc ELSE 0.0 END) THEN CASE WHEN land_max_unc IS NOT NULL AND NOT isnan(land_max_unc) THEN land_max_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_max_unc IS NOT NULL AND NOT isnan(land_max_unc) THEN land_max_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_max_unc,
           CASE WHEN isnan(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min ELSE land_min_mean END) THEN CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min ELSE land_min_mean END ELSE CAST(round(CAST(CASE WHEN land_min IS NOT NULL AND NOT isnan(land_min) THEN land_min ELSE land_min_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_min,
           CASE WHEN isnan(CASE WHEN land_min_unc IS NOT NULL AND NOT isnan(land_min_unc) THEN land_min_unc ELSE 0.0 END) THEN CASE WHEN land_min_unc IS NOT NULL AND NOT isnan(land_min_unc) THEN land_min_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_min_unc IS NOT NULL AND NOT isnan(land_min_unc) THEN land_min_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_min_unc,
           CASE WHEN isnan(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg ELSE land_ocean_avg_mean END) THEN CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg ELSE land_ocean_avg_mean END ELSE CAST(round(CAST(CASE WHEN land_ocean_avg IS NOT NULL AND NOT isnan(land_ocean_avg) THEN land_ocean_avg ELSE land_ocean_avg_mean END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_ocean_avg,
           CASE WHEN isnan(CASE WHEN land_ocean_avg_unc IS NOT NULL AND NOT isnan(land_ocean_avg_unc) THEN land_ocean_avg_unc ELSE 0.0 END) THEN CASE WHEN land_ocean_avg_unc IS NOT NULL AND NOT isnan(land_ocean_avg_unc) THEN land_ocean_avg_unc ELSE 0.0 END ELSE CAST(round(CAST(CASE WHEN land_ocean_avg_unc IS NOT NULL AND NOT isnan(land_ocean_avg_unc) THEN land_ocean_avg_unc ELSE 0.0 END AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS land_ocean_avg_unc
    FROM gbatch CROSS JOIN gmeans
)
SELECT dt, land_avg, land_avg_unc, land_max, land_max_unc, land_min, land_min_unc, land_ocean_avg, land_ocean_avg_unc FROM gclean
))
SELECT land_avg, land_avg_unc, land_max, land_max_unc, land_min, land_min_unc, land_ocean_avg, land_ocean_avg_unc, row_number() OVER (ORDER BY dt) - 1 AS global_detail_id FROM c_global
