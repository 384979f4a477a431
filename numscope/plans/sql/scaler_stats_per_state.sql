-- Scaler statistics per province.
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
SELECT state_code, 'murder' AS feature, count(*) AS n, avg(murder) AS mean, coalesce(stddev_samp(murder), 0) AS std FROM c GROUP BY state_code
UNION ALL
SELECT state_code, 'assault' AS feature, count(*) AS n, avg(assault) AS mean, coalesce(stddev_samp(assault), 0) AS std FROM c GROUP BY state_code
UNION ALL
SELECT state_code, 'urban_pop' AS feature, count(*) AS n, avg(urban_pop) AS mean, coalesce(stddev_samp(urban_pop), 0) AS std FROM c GROUP BY state_code
UNION ALL
SELECT state_code, 'rape' AS feature, count(*) AS n, avg(rape) AS mean, coalesce(stddev_samp(rape), 0) AS std FROM c GROUP BY state_code
