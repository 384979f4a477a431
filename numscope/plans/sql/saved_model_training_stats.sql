-- Scaler statistics of each saved model beside those of the reports in force
-- when it was saved.
WITH known AS (
    SELECT m.model_id, r.*
    FROM saved_models AS m JOIN district_rates AS r
        ON (m.state_code IS NULL OR r.state_code = m.state_code) AND r.reported_at <= m.created_at
    QUALIFY row_number() OVER (PARTITION BY m.model_id, district_id, year ORDER BY reported_at DESC, record_id DESC) = 1
),
valid AS (
    SELECT * FROM known
    WHERE murder >= 0 AND NOT isnan(murder) AND assault >= 0 AND urban_pop BETWEEN 0 AND 100 AND rape >= 0 AND NOT isnan(rape)
),
long AS (UNPIVOT (SELECT model_id, murder::DOUBLE AS murder, assault::DOUBLE AS assault, urban_pop::DOUBLE AS urban_pop,
                         rape::DOUBLE AS rape FROM valid) ON murder, assault, urban_pop, rape INTO NAME feature VALUE x),
stats AS (SELECT model_id, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std FROM long GROUP BY ALL),
named AS (SELECT model_id, unnest(features) AS feature, unnest(means) AS saved_mean, unnest(stds) AS saved_std,
                 generate_subscripts(features, 1)::INT - 1 AS position FROM saved_models)
SELECT model_id, position, feature, saved_mean, saved_std, coalesce(n, 0) AS n_rows, mean AS data_mean, std AS data_std
FROM named LEFT JOIN stats USING (model_id, feature)
