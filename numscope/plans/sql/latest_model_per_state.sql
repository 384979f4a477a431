-- The model in force per province (null: all provinces) and algorithm.
SELECT state_code, algorithm, model_id, k, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY state_code, algorithm ORDER BY created_at DESC, model_id DESC) AS rn
    FROM saved_models
) AS ranked WHERE rn = 1
