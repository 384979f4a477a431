-- Logged values that cannot be read for their key.
SELECT run_id, key, step, logged_at, value, reason FROM (
    SELECT *, CASE
        WHEN trim(value) = '' THEN 'empty'
        WHEN (key IN ('k_clusters', 'pcas', 'silhouette_score') OR regexp_full_match(key, 'pca_expl_var_[0-9]+'))
             AND NOT (regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE))) THEN 'not_number'
        WHEN regexp_full_match(key, 'cluster_[0-9]+')
             AND NOT (regexp_full_match(trim(value), '\[\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\]')
                      AND len(list_filter(string_split(trim(BOTH '[]' FROM trim(value)), ','), lambda t: NOT isfinite(TRY_CAST(trim(t) AS DOUBLE)))) = 0) THEN 'bad_vector'
        WHEN key = 'status' AND trim(value) NOT IN ('FINISHED', 'FAILED') THEN 'bad_status'
    END AS reason FROM run_log
) AS checked WHERE reason IS NOT NULL
