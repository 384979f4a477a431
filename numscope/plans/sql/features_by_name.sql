-- Named features in list order as f0..f3.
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
SELECT district_id, year, district_name, CAST(murder AS DOUBLE) AS f0, CAST(assault AS DOUBLE) AS f1, CAST(urban_pop AS DOUBLE) AS f2, CAST(rape AS DOUBLE) AS f3 FROM c
