-- Sample covariance of every ordered feature pair.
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
SELECT 'murder' AS feature_i, 'murder' AS feature_j, covar_samp(murder, murder) AS cov FROM c
UNION ALL
SELECT 'murder' AS feature_i, 'assault' AS feature_j, covar_samp(murder, assault) AS cov FROM c
UNION ALL
SELECT 'murder' AS feature_i, 'urban_pop' AS feature_j, covar_samp(murder, urban_pop) AS cov FROM c
UNION ALL
SELECT 'murder' AS feature_i, 'rape' AS feature_j, covar_samp(murder, rape) AS cov FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'murder' AS feature_j, covar_samp(assault, murder) AS cov FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'assault' AS feature_j, covar_samp(assault, assault) AS cov FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'urban_pop' AS feature_j, covar_samp(assault, urban_pop) AS cov FROM c
UNION ALL
SELECT 'assault' AS feature_i, 'rape' AS feature_j, covar_samp(assault, rape) AS cov FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'murder' AS feature_j, covar_samp(urban_pop, murder) AS cov FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'assault' AS feature_j, covar_samp(urban_pop, assault) AS cov FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'urban_pop' AS feature_j, covar_samp(urban_pop, urban_pop) AS cov FROM c
UNION ALL
SELECT 'urban_pop' AS feature_i, 'rape' AS feature_j, covar_samp(urban_pop, rape) AS cov FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'murder' AS feature_j, covar_samp(rape, murder) AS cov FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'assault' AS feature_j, covar_samp(rape, assault) AS cov FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'urban_pop' AS feature_j, covar_samp(rape, urban_pop) AS cov FROM c
UNION ALL
SELECT 'rape' AS feature_i, 'rape' AS feature_j, covar_samp(rape, rape) AS cov FROM c
