-- Rows each cleaning rule keeps out of the fits, per source table and reason.
WITH cleaned AS (
    SELECT file_id, line_no, line,
           CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
                ELSE regexp_replace(line, '\r$', '') END AS clean
    FROM csv_lines
),
fielded AS (
    SELECT *, list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                             lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM cleaned
),
heads AS (SELECT file_id, clean AS header, fields AS hfields FROM fielded WHERE line_no = 1),
body AS (SELECT f.*, h.header FROM fielded f LEFT JOIN heads h USING (file_id) WHERE f.line_no > 1),
tokens AS (
    SELECT *, trim(fields[2]) AS t1, trim(fields[3]) AS t2, trim(fields[4]) AS t3, trim(fields[5]) AS t4
    FROM body
),
typed AS (
    SELECT *,
        CASE WHEN lower(t1) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t1 AS DOUBLE) END AS murder,
        CASE WHEN lower(t2) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS INTEGER) END AS assault,
        CASE WHEN lower(t3) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t3, '[+-]?[0-9]+') THEN TRY_CAST(t3 AS INTEGER) END AS urban_pop,
        CASE WHEN lower(t4) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t4 AS DOUBLE) END AS rape,
        (lower(t1) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t1 AS DOUBLE) IS NOT NULL, false))
        OR (lower(t2) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t2, '[+-]?[0-9]+') AND TRY_CAST(t2 AS INTEGER) IS NOT NULL, false))
        OR (lower(t3) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t3, '[+-]?[0-9]+') AND TRY_CAST(t3 AS INTEGER) IS NOT NULL, false))
        OR (lower(t4) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t4 AS DOUBLE) IS NOT NULL, false)) AS bad
    FROM tokens
),
classified AS (
    SELECT *, CASE
        WHEN trim(clean) = '' THEN 'empty'
        WHEN lower(trim(clean)) = lower(trim(header)) THEN 'header'
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN bad THEN 'not_numeric'
    END AS reason
    FROM typed
),
first_req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) AS rn FROM rate_stream) AS ranked WHERE rn = 1
),
req AS (
    SELECT CASE
        WHEN g.model_id IS NULL THEN 'no_model'
        WHEN m.model_id IS NULL THEN 'unknown_model'
        WHEN NOT (g.murder IS NOT NULL AND g.assault IS NOT NULL AND g.urban_pop IS NOT NULL AND g.rape IS NOT NULL
      AND NOT isnan(g.murder) AND NOT isnan(g.rape)
      AND g.murder >= 0 AND g.assault >= 0 AND g.urban_pop >= 0 AND g.rape >= 0 AND g.urban_pop <= 100) THEN 'invalid_features'
    END AS reason
    FROM first_req g LEFT JOIN saved_models m ON m.model_id = g.model_id
),
rates AS (SELECT DISTINCT record_id, CASE
        WHEN murder IS NULL OR assault IS NULL OR urban_pop IS NULL OR rape IS NULL THEN 'null_feature'
        WHEN isnan(murder) OR isnan(rape) THEN 'nan_feature'
        WHEN murder < 0 OR assault < 0 OR urban_pop < 0 OR rape < 0 THEN 'negative'
        WHEN urban_pop > 100 THEN 'urban_pop_range'
    END AS reason FROM district_rates),
logs AS (SELECT CASE
        WHEN trim(value) = '' THEN 'empty'
        WHEN (key IN ('k_clusters', 'pcas', 'silhouette_score') OR regexp_full_match(key, 'pca_expl_var_[0-9]+'))
             AND NOT (regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE))) THEN 'not_number'
        WHEN regexp_full_match(key, 'cluster_[0-9]+')
             AND NOT (regexp_full_match(trim(value), '\[\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\]')
                      AND len(list_filter(string_split(trim(BOTH '[]' FROM trim(value)), ','), lambda t: NOT isfinite(TRY_CAST(trim(t) AS DOUBLE)))) = 0) THEN 'bad_vector'
        WHEN key = 'status' AND trim(value) NOT IN ('FINISHED', 'FAILED') THEN 'bad_status'
    END AS reason FROM run_log),
mv AS (SELECT DISTINCT model_id, kind, idx, vec FROM model_vectors),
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

SELECT 'district_rates' AS source, reason, count(*) AS n FROM rates WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'csv_lines', reason, count(*) FROM classified WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'run_log', reason, count(*) FROM logs WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'rate_stream', reason, count(*) FROM req WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'saved_models', reason, count(*) FROM r WHERE reason IS NOT NULL GROUP BY reason
