-- Scored requests per hour of event time, model and cluster.
WITH msgs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) AS rn FROM rate_stream
    ) AS ranked WHERE rn = 1
),
mv AS (SELECT DISTINCT model_id, kind, idx, vec FROM model_vectors),
dec AS (
    SELECT g.*, m.algorithm AS m_alg, m.features, m.means, m.stds, CASE
        WHEN g.model_id IS NULL THEN 'no_model'
        WHEN m.model_id IS NULL THEN 'unknown_model'
        WHEN m.algorithm <> 'kmeans' THEN 'wrong_algorithm'
        WHEN NOT (g.murder IS NOT NULL AND g.assault IS NOT NULL AND g.urban_pop IS NOT NULL AND g.rape IS NOT NULL
      AND NOT isnan(g.murder) AND NOT isnan(g.rape)
      AND g.murder >= 0 AND g.assault >= 0 AND g.urban_pop >= 0 AND g.rape >= 0 AND g.urban_pop <= 100) THEN 'invalid_features'
    END AS reason
    FROM msgs g LEFT JOIN saved_models m ON m.model_id = g.model_id
),
zj AS (
    SELECT d.msg_id, d.model_id, d.event_time, j,
           CASE WHEN d.stds[j] = 0 THEN 0.0 ELSE (CASE d.features[j] WHEN 'murder' THEN CAST(d.murder AS DOUBLE) WHEN 'assault' THEN CAST(d.assault AS DOUBLE) WHEN 'urban_pop' THEN CAST(d.urban_pop AS DOUBLE) WHEN 'rape' THEN CAST(d.rape AS DOUBLE) END - d.means[j]) / d.stds[j] END AS z
    FROM dec d, range(1, len(d.features) + 1) AS t(j)
    WHERE d.reason IS NULL
),
dist AS (
    SELECT zj.msg_id, zj.model_id, zj.event_time, v.idx, sum((zj.z - v.vec[zj.j]) * (zj.z - v.vec[zj.j])) AS sq
    FROM zj JOIN mv v ON v.model_id = zj.model_id AND v.kind = 'center'
    GROUP BY zj.msg_id, zj.model_id, zj.event_time, v.idx
),
near AS (
    SELECT msg_id, model_id, event_time, CAST(idx AS INTEGER) AS cluster, sqrt(sq) AS distance FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY sq, idx) AS rn FROM dist
    ) AS ranked_dist WHERE rn = 1
)
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start, model_id, cluster, count(*) AS n
FROM near GROUP BY window_start, model_id, cluster
