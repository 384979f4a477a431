-- Requests without a known model, answered by the model in force for the
-- district's province, else by the one for all provinces.
WITH requests AS (
    SELECT * FROM rate_stream QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) = 1
),
valid AS (
    SELECT * FROM requests
    WHERE (model_id IS NULL OR model_id NOT IN (SELECT model_id FROM saved_models))
        AND murder >= 0 AND NOT isnan(murder) AND assault >= 0 AND urban_pop BETWEEN 0 AND 100 AND rape >= 0 AND NOT isnan(rape)
),
provinces AS (
    SELECT district_id, state_code FROM district_rates
    QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY reported_at DESC, record_id DESC) = 1
),
in_force AS (
    SELECT * FROM saved_models WHERE algorithm = 'kmeans'
    QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY created_at DESC, model_id DESC) = 1
),
chosen AS (
    SELECT v.* EXCLUDE (model_id), coalesce(own.model_id, everywhere.model_id) AS model_id
    FROM valid AS v LEFT JOIN provinces USING (district_id) LEFT JOIN in_force AS own USING (state_code)
    LEFT JOIN (SELECT model_id FROM in_force WHERE state_code IS NULL) AS everywhere ON true
),
distances AS (
    SELECT c.msg_id, m.model_id, c.event_time, v.idx, sqrt(list_sum(list_transform(
        generate_series(1, len(m.features)), lambda j: ((CASE WHEN m.stds[j] = 0 THEN 0 ELSE (
            CASE m.features[j] WHEN 'murder' THEN murder WHEN 'assault' THEN assault WHEN 'urban_pop' THEN urban_pop
            ELSE rape END - m.means[j]) / m.stds[j] END) - v.vec[j]) ** 2))) AS distance
    FROM chosen AS c LEFT JOIN saved_models AS m USING (model_id)
    LEFT JOIN (SELECT DISTINCT * FROM model_vectors WHERE kind = 'center') AS v ON v.model_id = m.model_id
)
SELECT msg_id, model_id, event_time, idx AS cluster, distance FROM distances
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY distance, idx) = 1
