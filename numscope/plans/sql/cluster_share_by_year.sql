-- Share of each saved-model cluster per year.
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
    SELECT c.district_id, c.year, c.state_code, m.model_id, j,
           CASE WHEN m.stds[j] = 0 THEN 0.0 ELSE (CASE m.features[j] WHEN 'murder' THEN CAST(c.murder AS DOUBLE) WHEN 'assault' THEN CAST(c.assault AS DOUBLE) WHEN 'urban_pop' THEN CAST(c.urban_pop AS DOUBLE) WHEN 'rape' THEN CAST(c.rape AS DOUBLE) END - m.means[j]) / m.stds[j] END AS z
    FROM c JOIN saved_models m ON m.model_id = (SELECT model_id FROM pick), range(1, len(m.features) + 1) AS t(j)
),
dist AS (
    SELECT zj.district_id, zj.year, v.idx, sum((zj.z - v.vec[zj.j]) * (zj.z - v.vec[zj.j])) AS sq
    FROM zj JOIN mv v ON v.model_id = zj.model_id AND v.kind = 'center'
    GROUP BY zj.district_id, zj.year, v.idx
),
near AS (
    SELECT district_id, year, idx AS cluster, sq FROM (
        SELECT *, row_number() OVER (PARTITION BY district_id, year ORDER BY sq, idx) AS rn FROM dist
    ) AS ranked_dist WHERE rn = 1
),
per AS (SELECT year, CAST(cluster AS INTEGER) AS cluster, count(*) AS n FROM near GROUP BY year, cluster)
SELECT year, cluster, n, n / sum(n) OVER (PARTITION BY year) AS share FROM per
