-- Pearson correlation of every ordered feature pair.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at DESC, record_id DESC) AS rn
    FROM district_rates
),
c AS (
    SELECT * EXCLUDE (rn) FROM ranked
    WHERE rn = 1
      AND murder IS NOT NULL AND assault IS NOT NULL AND urban_pop IS NOT NULL AND rape IS NOT NULL
      AND NOT isnan(murder) AND NOT isnan(rape)
      AND murder >= 0 AND assault >= 0 AND urban_pop >= 0 AND rape >= 0 AND urban_pop <= 100
)
SELECT 'murder' AS feature_i, 'murder' AS feature_j, CASE WHEN stddev_samp(murder) > 0 THEN 1.0 END AS corr FROM c
UNION ALL
SELECT 'murder' AS feature_i, 'assault' AS feature_j, CASE WHEN stddev_samp(murder) > 0 AND stddev_samp(assault) > 0 THEN corr(murder, assault) END AS corr FROM c
UNION ALL
SELECT 'murder' AS feature_i, 'urban_pop' AS feature_j, CASE WHEN stddev_samp(murder) > 0 AND stddev_samp(urban_pop) > 0 THEN corr(murder, urban_pop) END AS corr FROM c
UNION ALL
SELECT 'murder' AS feature_i, 'rape' AS feature_j, CASE WHEN stddev_samp(murder) > 0 AND stddev_samp(rape) > 0 THEN corr(murder, rape) END AS corr FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'murder' AS feature_j, CASE WHEN stddev_samp(assault) > 0 AND stddev_samp(murder) > 0 THEN corr(assault, murder) END AS corr FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'assault' AS feature_j, CASE WHEN stddev_samp(assault) > 0 THEN 1.0 END AS corr FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'urban_pop' AS feature_j, CASE WHEN stddev_samp(assault) > 0 AND stddev_samp(urban_pop) > 0 THEN corr(assault, urban_pop) END AS corr FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'rape' AS feature_j, CASE WHEN stddev_samp(assault) > 0 AND stddev_samp(rape) > 0 THEN corr(assault, rape) END AS corr FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'murder' AS feature_j, CASE WHEN stddev_samp(urban_pop) > 0 AND stddev_samp(murder) > 0 THEN corr(urban_pop, murder) END AS corr FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'assault' AS feature_j, CASE WHEN stddev_samp(urban_pop) > 0 AND stddev_samp(assault) > 0 THEN corr(urban_pop, assault) END AS corr FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'urban_pop' AS feature_j, CASE WHEN stddev_samp(urban_pop) > 0 THEN 1.0 END AS corr FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'rape' AS feature_j, CASE WHEN stddev_samp(urban_pop) > 0 AND stddev_samp(rape) > 0 THEN corr(urban_pop, rape) END AS corr FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'murder' AS feature_j, CASE WHEN stddev_samp(rape) > 0 AND stddev_samp(murder) > 0 THEN corr(rape, murder) END AS corr FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'assault' AS feature_j, CASE WHEN stddev_samp(rape) > 0 AND stddev_samp(assault) > 0 THEN corr(rape, assault) END AS corr FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'urban_pop' AS feature_j, CASE WHEN stddev_samp(rape) > 0 AND stddev_samp(urban_pop) > 0 THEN corr(rape, urban_pop) END AS corr FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'rape' AS feature_j, CASE WHEN stddev_samp(rape) > 0 THEN 1.0 END AS corr FROM c
