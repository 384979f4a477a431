-- Z-scores of current valid rates.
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
SELECT district_id, year, CASE WHEN s0 = 0 THEN 0.0 ELSE (murder - m0) / s0 END AS z_murder, CASE WHEN s1 = 0 THEN 0.0 ELSE (assault - m1) / s1 END AS z_assault, CASE WHEN s2 = 0 THEN 0.0 ELSE (urban_pop - m2) / s2 END AS z_urban_pop, CASE WHEN s3 = 0 THEN 0.0 ELSE (rape - m3) / s3 END AS z_rape
FROM c, st
