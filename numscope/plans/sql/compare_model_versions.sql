-- Rows of current valid rates by their cluster under neighbouring versions of a
-- saved k-means model.
WITH valid AS (
    SELECT * FROM (
        SELECT * FROM district_rates
        QUALIFY row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at DESC, record_id DESC) = 1)
    WHERE murder >= 0 AND NOT isnan(murder) AND assault >= 0 AND urban_pop BETWEEN 0 AND 100 AND rape >= 0 AND NOT isnan(rape)
),
versions AS (
    SELECT *, lag(model_id) OVER (PARTITION BY state_code ORDER BY created_at, model_id) AS old_model_id
    FROM saved_models WHERE algorithm = 'kmeans'
),
labelled AS (
    SELECT m.model_id, district_id, year, v.idx
    FROM versions AS m JOIN valid AS r ON m.state_code IS NULL OR m.state_code = r.state_code
    JOIN (SELECT DISTINCT * FROM model_vectors WHERE kind = 'center') AS v ON v.model_id = m.model_id
    QUALIFY row_number() OVER (PARTITION BY m.model_id, district_id, year ORDER BY list_sum(list_transform(
        generate_series(1, len(m.features)), lambda j: ((CASE WHEN m.stds[j] = 0 THEN 0 ELSE (
            CASE m.features[j] WHEN 'murder' THEN murder WHEN 'assault' THEN assault WHEN 'urban_pop' THEN urban_pop
            ELSE rape END - m.means[j]) / m.stds[j] END) - v.vec[j]) ** 2)), v.idx) = 1
),
pairs AS (
    SELECT m.state_code, m.old_model_id, m.model_id AS new_model_id, n.idx AS new_cluster, o.idx AS old_cluster, count(*) AS n
    FROM versions AS m JOIN labelled AS n USING (model_id)
    JOIN labelled AS o ON o.model_id = m.old_model_id AND o.district_id = n.district_id AND o.year = n.year
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY new_model_id, new_cluster) AS share FROM pairs
