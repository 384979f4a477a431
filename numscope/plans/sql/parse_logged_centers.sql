-- Logged cluster centres as numbers.
WITH cur AS (
    SELECT run_id, kind, key, value, (CASE
        WHEN trim(value) = '' THEN 'empty'
        WHEN (key IN ('k_clusters', 'pcas', 'silhouette_score') OR regexp_full_match(key, 'pca_expl_var_[0-9]+'))
             AND NOT (regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE))) THEN 'not_number'
        WHEN regexp_full_match(key, 'cluster_[0-9]+')
             AND NOT (regexp_full_match(trim(value), '\[\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\]')
                      AND len(list_filter(string_split(trim(BOTH '[]' FROM trim(value)), ','), lambda t: NOT isfinite(TRY_CAST(trim(t) AS DOUBLE)))) = 0) THEN 'bad_vector'
        WHEN key = 'status' AND trim(value) NOT IN ('FINISHED', 'FAILED') THEN 'bad_status'
    END) IS NULL AND lower(trim(value)) <> 'nan' AS ok FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value DESC) AS rn
        FROM run_log
    ) AS ranked WHERE rn = 1
),
runs AS (
    SELECT run_id,
        max(CASE WHEN key = 'algorithm' AND ok THEN trim(value) END) AS algorithm,
        max(CASE WHEN key = 'status' AND ok THEN trim(value) END) AS status,
        max(CASE WHEN key = 'dataset' AND ok THEN trim(value) END) AS dataset,
        max(CASE WHEN key = 'k_clusters' AND ok AND regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END) AS k_clusters,
        max(CASE WHEN key = 'pcas' AND ok THEN CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS INTEGER) END) AS pcas,
        max(CASE WHEN key = 'silhouette_score' AND ok THEN TRY_CAST(trim(value) AS DOUBLE) END) AS silhouette,
        CAST(count(DISTINCT CASE WHEN regexp_full_match(key, 'cluster_[0-9]+') AND ok THEN key END) AS INTEGER) AS n_centers,
        CAST(count(DISTINCT CASE WHEN regexp_full_match(key, 'pca_expl_var_[0-9]+') AND ok THEN key END) AS INTEGER) AS n_ratios
    FROM cur GROUP BY run_id
)
SELECT run_id, CAST(regexp_extract(key, 'cluster_([0-9]+)', 1) AS INTEGER) AS cluster, CAST(p - 1 AS INTEGER) AS position,
       CAST(trim(string_split(trim(BOTH '[]' FROM trim(value)), ',')[p]) AS DOUBLE) AS center
FROM cur, range(1, 5) AS t(p)
WHERE regexp_full_match(key, 'cluster_[0-9]+') AND ok
