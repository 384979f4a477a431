-- The feature vector of each current valid rate in long form.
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
SELECT district_id, year, 0 AS position, CAST(murder AS DOUBLE) AS value FROM c
UNION ALL
SELECT district_id, year, 1 AS position, CAST(assault AS DOUBLE) AS value FROM c
UNION ALL
SELECT district_id, year, 2 AS position, CAST(urban_pop AS DOUBLE) AS value FROM c
UNION ALL
SELECT district_id, year, 3 AS position, CAST(rape AS DOUBLE) AS value FROM c
