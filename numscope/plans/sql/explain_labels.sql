-- How much closer each rate is to the own centre than to the runner-up's, in
-- squared units of the model in force.
WITH valid AS (
    SELECT * FROM (
        SELECT * FROM district_rates
        QUALIFY row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at DESC, record_id DESC) = 1)
    WHERE murder >= 0 AND NOT isnan(murder) AND assault >= 0 AND urban_pop BETWEEN 0 AND 100 AND rape >= 0 AND NOT isnan(rape)
),
in_force AS (
    SELECT * FROM saved_models WHERE algorithm = 'kmeans'
    QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY created_at DESC, model_id DESC) = 1
),
chosen AS (
    SELECT v.*, coalesce(own.model_id, everywhere.model_id) AS model_id
    FROM valid AS v LEFT JOIN in_force AS own USING (state_code)
    LEFT JOIN (SELECT model_id FROM in_force WHERE state_code IS NULL) AS everywhere ON true
),
offsets AS (
    SELECT c.district_id, c.year, c.model_id, v.idx, m.features, list_transform(
        generate_series(1, len(m.features)), lambda j: ((CASE WHEN m.stds[j] = 0 THEN 0 ELSE (
            CASE m.features[j] WHEN 'murder' THEN murder WHEN 'assault' THEN assault WHEN 'urban_pop' THEN urban_pop
            ELSE rape END - m.means[j]) / m.stds[j] END) - v.vec[j]) ** 2) AS squares
    FROM chosen AS c LEFT JOIN saved_models AS m USING (model_id)
    LEFT JOIN (SELECT DISTINCT * FROM model_vectors WHERE kind = 'center') AS v ON v.model_id = m.model_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY district_id, year ORDER BY list_sum(squares), idx) AS place FROM offsets
),
pulls AS (
    SELECT a.district_id, a.year, a.model_id, a.idx AS cluster, b.idx AS runner_up,
        CASE WHEN b.idx IS NOT NULL THEN coalesce(b.squares[list_position(a.features, 'murder')] - a.squares[list_position(a.features, 'murder')], 0) END AS pull_murder,
        CASE WHEN b.idx IS NOT NULL THEN coalesce(b.squares[list_position(a.features, 'assault')] - a.squares[list_position(a.features, 'assault')], 0) END AS pull_assault,
        CASE WHEN b.idx IS NOT NULL THEN coalesce(b.squares[list_position(a.features, 'urban_pop')] - a.squares[list_position(a.features, 'urban_pop')], 0) END AS pull_urban_pop,
        CASE WHEN b.idx IS NOT NULL THEN coalesce(b.squares[list_position(a.features, 'rape')] - a.squares[list_position(a.features, 'rape')], 0) END AS pull_rape
    FROM ranked AS a LEFT JOIN ranked AS b ON a.district_id = b.district_id AND a.year = b.year AND b.place = 2
    WHERE a.place = 1
)
SELECT *, pull_murder + pull_assault + pull_urban_pop + pull_rape AS margin,
    CASE greatest(pull_murder, pull_assault, pull_urban_pop, pull_rape) WHEN pull_murder THEN 'murder'
        WHEN pull_assault THEN 'assault' WHEN pull_urban_pop THEN 'urban_pop' WHEN pull_rape THEN 'rape' END AS main_rate
FROM pulls
