-- Labels of saved k-means models that later reports changed.
WITH scoped AS (
    SELECT m.model_id, m.created_at, m.features, m.means, m.stds, r.*
    FROM saved_models AS m JOIN district_rates AS r ON m.state_code IS NULL OR m.state_code = r.state_code
    WHERE m.algorithm = 'kmeans'
),
both_records AS (
    SELECT 'old' AS which, * FROM (SELECT * FROM scoped WHERE reported_at <= created_at
        QUALIFY row_number() OVER (PARTITION BY model_id, district_id, year ORDER BY reported_at DESC, record_id DESC) = 1)
    UNION ALL
    SELECT 'new' AS which, * FROM (SELECT * FROM scoped
        QUALIFY row_number() OVER (PARTITION BY model_id, district_id, year ORDER BY reported_at DESC, record_id DESC) = 1)
),
labelled AS (
    SELECT m.which, m.model_id, district_id, year, v.idx, record_id, reported_at
    FROM both_records AS m JOIN (SELECT DISTINCT * FROM model_vectors WHERE kind = 'center') AS v USING (model_id)
    WHERE murder >= 0 AND NOT isnan(murder) AND assault >= 0 AND urban_pop BETWEEN 0 AND 100 AND rape >= 0 AND NOT isnan(rape)
    QUALIFY row_number() OVER (PARTITION BY m.which, m.model_id, district_id, year ORDER BY list_sum(list_transform(
        generate_series(1, len(m.features)), lambda j: ((CASE WHEN m.stds[j] = 0 THEN 0 ELSE (
            CASE m.features[j] WHEN 'murder' THEN murder WHEN 'assault' THEN assault WHEN 'urban_pop' THEN urban_pop
            ELSE rape END - m.means[j]) / m.stds[j] END) - v.vec[j]) ** 2)), v.idx) = 1
)
SELECT o.model_id, o.district_id, o.year, o.idx AS old_cluster, l.idx AS new_cluster, n.record_id, n.reported_at
FROM labelled AS o JOIN both_records AS n ON n.which = 'new' AND n.model_id = o.model_id
    AND n.district_id = o.district_id AND n.year = o.year
LEFT JOIN labelled AS l ON l.which = 'new' AND l.model_id = o.model_id AND l.district_id = o.district_id AND l.year = o.year
WHERE o.which = 'old' AND o.idx IS DISTINCT FROM l.idx
