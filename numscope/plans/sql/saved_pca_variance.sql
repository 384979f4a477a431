-- Share of today's scaled variance explained by each saved component.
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
    WHERE algorithm = 'pca' AND state_code IS NULL
    ORDER BY created_at DESC, model_id DESC LIMIT 1
),
zp AS (
    SELECT c.district_id, c.year, c.state_code, m.model_id, j,
           CASE WHEN m.stds[j] = 0 THEN 0.0 ELSE (CASE m.features[j] WHEN 'murder' THEN CAST(c.murder AS DOUBLE) WHEN 'assault' THEN CAST(c.assault AS DOUBLE) WHEN 'urban_pop' THEN CAST(c.urban_pop AS DOUBLE) WHEN 'rape' THEN CAST(c.rape AS DOUBLE) END - m.means[j]) / m.stds[j] END AS z
    FROM c JOIN saved_models m ON m.model_id = (SELECT model_id FROM pick), range(1, len(m.features) + 1) AS t(j)
),
sc AS (
    SELECT v.idx, zp.district_id, zp.year, sum(zp.z * v.vec[zp.j]) AS score
    FROM zp JOIN mv v ON v.model_id = zp.model_id AND v.kind = 'component'
    GROUP BY v.idx, zp.district_id, zp.year
),
zv AS (SELECT sum(v) AS total FROM (SELECT var_samp(z) AS v FROM zp GROUP BY j) AS per_j)
SELECT CAST(idx AS INTEGER) AS component, CASE WHEN (SELECT total FROM zv) <> 0 THEN var_samp(score) / (SELECT total FROM zv) END AS share
FROM sc GROUP BY idx
