-- Silhouette of the latest all-province saved k-means labelling, raw and in the model's scaled units.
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
mv AS (SELECT DISTINCT model_id, kind, idx, vec FROM model_vectors),
pick AS (
    SELECT model_id FROM saved_models
    WHERE algorithm = 'kmeans' AND state_code IS NULL
    ORDER BY created_at DESC, model_id DESC LIMIT 1
),
zj AS (
    SELECT c.district_id, c.year, m.model_id, j,
           CASE WHEN m.stds[j] = 0 THEN 0.0 ELSE (CASE m.features[j] WHEN 'murder' THEN CAST(c.murder AS DOUBLE) WHEN 'assault' THEN CAST(c.assault AS DOUBLE) WHEN 'urban_pop' THEN CAST(c.urban_pop AS DOUBLE) WHEN 'rape' THEN CAST(c.rape AS DOUBLE) END - m.means[j]) / m.stds[j] END AS z
    FROM c JOIN saved_models m ON m.model_id = (SELECT model_id FROM pick), range(1, len(m.features) + 1) AS t(j)
),
dist AS (
    SELECT zj.district_id, zj.year, v.idx, sum((zj.z - v.vec[zj.j]) * (zj.z - v.vec[zj.j])) AS sq
    FROM zj JOIN mv v ON v.model_id = zj.model_id AND v.kind = 'center'
    GROUP BY zj.district_id, zj.year, v.idx
),
near AS (
    SELECT district_id, year, idx AS cluster FROM (
        SELECT *, row_number() OVER (PARTITION BY district_id, year ORDER BY sq, idx) AS rn FROM dist
    ) AS ranked_dist WHERE rn = 1
),
zw AS (
    SELECT district_id, year, max(CASE WHEN j = 1 THEN z END) AS z0, max(CASE WHEN j = 2 THEN z END) AS z1, max(CASE WHEN j = 3 THEN z END) AS z2, max(CASE WHEN j = 4 THEN z END) AS z3
    FROM zj GROUP BY district_id, year
),
pts AS (
    SELECT 'raw' AS space, c.district_id || '/' || c.year AS rid, n.cluster AS cl,
           CAST(c.murder AS DOUBLE) AS x0, CAST(c.assault AS DOUBLE) AS x1, CAST(c.urban_pop AS DOUBLE) AS x2, CAST(c.rape AS DOUBLE) AS x3
    FROM c JOIN near n USING (district_id, year)
    UNION ALL
    SELECT 'scaled', zw.district_id || '/' || zw.year, n.cluster, z0, z1, z2, z3
    FROM zw JOIN near n USING (district_id, year)
),
cs AS MATERIALIZED (
    SELECT space, cl, count(*) AS n, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, var_pop(x0) + var_pop(x1) + var_pop(x2) + var_pop(x3) AS v
    FROM pts GROUP BY space, cl
),
d AS (
    SELECT p.space, p.rid, p.cl AS own, q.cl, q.n, (p.x0 - q.m0) * (p.x0 - q.m0) + (p.x1 - q.m1) * (p.x1 - q.m1) + (p.x2 - q.m2) * (p.x2 - q.m2) + (p.x3 - q.m3) * (p.x3 - q.m3) + q.v AS dist
    FROM pts p JOIN cs q ON p.space = q.space
),
ab AS (
    SELECT space, rid, own,
           max(CASE WHEN cl = own THEN (CASE WHEN n > 1 THEN dist * n / (n - 1) ELSE 0 END) END) AS a,
           min(CASE WHEN cl <> own THEN dist END) AS b,
           max(CASE WHEN cl = own THEN n END) AS n_own
    FROM d GROUP BY space, rid, own
),
s AS (
    SELECT *, CASE WHEN n_own <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
    FROM ab
)
SELECT space, CAST((SELECT count(*) FROM cs WHERE cs.space = s.space) AS INTEGER) AS n_clusters,
       CASE WHEN (SELECT count(*) FROM cs WHERE cs.space = s.space) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM s GROUP BY space
