-- Shares of each model's clusters among a month's requests and among the data
-- known when the model was saved.
WITH models AS (SELECT * FROM saved_models WHERE algorithm = 'kmeans'),
requests AS (
    SELECT r.*, date_trunc('month', event_time)::DATE AS month
    FROM (SELECT * FROM rate_stream QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) = 1) AS r
    SEMI JOIN models USING (model_id)
),
known AS (
    SELECT m.model_id, r.* FROM models AS m JOIN district_rates AS r
        ON (m.state_code IS NULL OR r.state_code = m.state_code) AND r.reported_at <= m.created_at
    QUALIFY row_number() OVER (PARTITION BY m.model_id, district_id, year ORDER BY reported_at DESC, record_id DESC) = 1
),
rows_ AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT model_id, month, murder, assault, urban_pop, rape FROM requests
        UNION ALL SELECT model_id, NULL, murder, assault, urban_pop, rape FROM known)
    WHERE murder >= 0 AND NOT isnan(murder) AND assault >= 0 AND urban_pop BETWEEN 0 AND 100 AND rape >= 0 AND NOT isnan(rape)
),
centres AS (SELECT DISTINCT * FROM model_vectors WHERE kind = 'center'),
labelled AS (
    SELECT r.id, r.model_id, r.month, v.idx
    FROM rows_ AS r JOIN models AS m USING (model_id) JOIN centres AS v ON v.model_id = r.model_id
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY list_sum(list_transform(
        generate_series(1, len(m.features)), lambda j: ((CASE WHEN m.stds[j] = 0 THEN 0 ELSE (
            CASE m.features[j] WHEN 'murder' THEN murder WHEN 'assault' THEN assault WHEN 'urban_pop' THEN urban_pop
            ELSE rape END - m.means[j]) / m.stds[j] END) - v.vec[j]) ** 2)), v.idx) = 1
),
each AS (
    SELECT s.model_id, s.month, v.idx AS cluster,
        (SELECT count(*) FROM labelled AS l WHERE l.model_id = s.model_id AND l.month = s.month AND l.idx = v.idx) AS n_requests,
        (SELECT count(*) FROM labelled AS l WHERE l.model_id = s.model_id AND l.month IS NULL AND l.idx = v.idx) AS n_training
    FROM (SELECT DISTINCT model_id, month FROM labelled WHERE month IS NOT NULL) AS s JOIN centres AS v USING (model_id)
),
shares AS (
    SELECT * EXCLUDE (n_training), n_requests / sum(n_requests) OVER shown AS share_requests,
        n_training / nullif(sum(n_training) OVER shown, 0) AS share_training
    FROM each WINDOW shown AS (PARTITION BY model_id, month)
)
SELECT *, sum(abs(share_requests - share_training)) OVER (PARTITION BY model_id, month) / 2 AS drift FROM shares
