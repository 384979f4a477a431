-- Consistency of every saved model, with the first failing rule.
WITH mv AS (SELECT DISTINCT model_id, kind, idx, vec FROM model_vectors),
vk AS (
    SELECT m.model_id, count(v.idx) AS n_vec, count(DISTINCT v.idx) AS n_idx, min(v.idx) AS lo, max(v.idx) AS hi,
           bool_or(len(v.vec) <> len(m.features)) AS bad_len
    FROM saved_models m
    LEFT JOIN mv v ON v.model_id = m.model_id
        AND v.kind = CASE m.algorithm WHEN 'kmeans' THEN 'center' WHEN 'pca' THEN 'component' END
    GROUP BY m.model_id
),
r AS (
    SELECT m.model_id, CASE
        WHEN len(m.features) <> len(m.means) OR len(m.features) <> len(m.stds)
             OR len(list_filter(m.features, lambda f: f NOT IN ('murder', 'assault', 'urban_pop', 'rape'))) > 0
             OR len(list_distinct(m.features)) <> len(m.features) THEN 'bad_features'
        WHEN NOT (vk.n_vec = m.k AND vk.n_idx = m.k AND vk.lo = 0 AND vk.hi = m.k - 1) OR vk.n_vec = 0 THEN 'vector_count'
        WHEN coalesce(vk.bad_len, false) THEN 'vector_length'
        WHEN len(list_filter(m.stds, lambda s: s = 0)) > 0 THEN 'zero_std'
    END AS reason
    FROM saved_models m JOIN vk USING (model_id)
)
SELECT model_id, reason IS NULL AS valid, reason FROM r
