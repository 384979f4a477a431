-- Scaler statistics over current valid rates: mean and sample std per feature.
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
),
st AS (
    SELECT avg(murder) AS m0, coalesce(stddev_samp(murder), 0) AS s0,
           avg(assault) AS m1, coalesce(stddev_samp(assault), 0) AS s1,
           avg(urban_pop) AS m2, coalesce(stddev_samp(urban_pop), 0) AS s2,
           avg(rape) AS m3, coalesce(stddev_samp(rape), 0) AS s3
    FROM c
)
SELECT 'murder' AS feature, 0 AS position, m0 AS mean, s0 AS std FROM st
UNION ALL
SELECT 'assault' AS feature, 1 AS position, m1 AS mean, s1 AS std FROM st
UNION ALL
SELECT 'urban_pop' AS feature, 2 AS position, m2 AS mean, s2 AS std FROM st
UNION ALL
SELECT 'rape' AS feature, 3 AS position, m3 AS mean, s3 AS std FROM st
