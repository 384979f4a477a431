-- Silhouette of the province labelling per province and space.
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
),
pts AS (
    SELECT 'raw' AS space, district_id, year, state_code AS cl,
           CAST(murder AS DOUBLE) AS x0, CAST(assault AS DOUBLE) AS x1, CAST(urban_pop AS DOUBLE) AS x2, CAST(rape AS DOUBLE) AS x3
    FROM c
    UNION ALL
    SELECT 'scaled', district_id, year, state_code, CASE WHEN s0 = 0 THEN 0.0 ELSE (murder - m0) / s0 END, CASE WHEN s1 = 0 THEN 0.0 ELSE (assault - m1) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE (urban_pop - m2) / s2 END, CASE WHEN s3 = 0 THEN 0.0 ELSE (rape - m3) / s3 END
    FROM c, st
),
cs AS (
    SELECT space, cl, count(*) AS n, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
           var_pop(x0) + var_pop(x1) + var_pop(x2) + var_pop(x3) AS v
    FROM pts GROUP BY space, cl
),
d AS (
    SELECT p.space, p.district_id, p.year, p.cl AS own, q.cl, q.n,
           (p.x0 - q.m0) * (p.x0 - q.m0) + (p.x1 - q.m1) * (p.x1 - q.m1)
         + (p.x2 - q.m2) * (p.x2 - q.m2) + (p.x3 - q.m3) * (p.x3 - q.m3) + q.v AS dist
    FROM pts p JOIN cs q ON p.space = q.space
),
ab AS (
    SELECT space, district_id, year, own,
           max(CASE WHEN cl = own THEN (CASE WHEN n > 1 THEN dist * n / (n - 1) ELSE 0 END) END) AS a,
           min(CASE WHEN cl <> own THEN dist END) AS b,
           max(CASE WHEN cl = own THEN n END) AS n_own
    FROM d GROUP BY space, district_id, year, own
),
s AS (
    SELECT *, CASE WHEN n_own <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
    FROM ab
)
SELECT space, own AS state_code, count(*) AS n, avg(s) AS silhouette FROM s GROUP BY space, own
