-- Per raw feature over distinct records: counts, nulls, NaN, range, mean and sample std.
WITH d AS (SELECT DISTINCT * FROM district_rates)
    SELECT 'murder' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE murder IS NULL) AS n_null,
           count(*) FILTER (WHERE isnan(CAST(murder AS DOUBLE))) AS n_nan, min(CASE WHEN NOT isnan(CAST(murder AS DOUBLE)) THEN CAST(murder AS DOUBLE) END) AS min, max(CASE WHEN NOT isnan(CAST(murder AS DOUBLE)) THEN CAST(murder AS DOUBLE) END) AS max,
           avg(CASE WHEN NOT isnan(CAST(murder AS DOUBLE)) THEN CAST(murder AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(murder AS DOUBLE)) THEN CAST(murder AS DOUBLE) END) AS std
    FROM d
UNION ALL
    SELECT 'assault' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE assault IS NULL) AS n_null,
           CAST(0 AS BIGINT) AS n_nan, min(CASE WHEN NOT isnan(CAST(assault AS DOUBLE)) THEN CAST(assault AS DOUBLE) END) AS min, max(CASE WHEN NOT isnan(CAST(assault AS DOUBLE)) THEN CAST(assault AS DOUBLE) END) AS max,
           avg(CASE WHEN NOT isnan(CAST(assault AS DOUBLE)) THEN CAST(assault AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(assault AS DOUBLE)) THEN CAST(assault AS DOUBLE) END) AS std
    FROM d
UNION ALL
    SELECT 'urban_pop' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE urban_pop IS NULL) AS n_null,
           CAST(0 AS BIGINT) AS n_nan, min(CASE WHEN NOT isnan(CAST(urban_pop AS DOUBLE)) THEN CAST(urban_pop AS DOUBLE) END) AS min, max(CASE WHEN NOT isnan(CAST(urban_pop AS DOUBLE)) THEN CAST(urban_pop AS DOUBLE) END) AS max,
           avg(CASE WHEN NOT isnan(CAST(urban_pop AS DOUBLE)) THEN CAST(urban_pop AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(urban_pop AS DOUBLE)) THEN CAST(urban_pop AS DOUBLE) END) AS std
    FROM d
UNION ALL
    SELECT 'rape' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE rape IS NULL) AS n_null,
           count(*) FILTER (WHERE isnan(CAST(rape AS DOUBLE))) AS n_nan, min(CASE WHEN NOT isnan(CAST(rape AS DOUBLE)) THEN CAST(rape AS DOUBLE) END) AS min, max(CASE WHEN NOT isnan(CAST(rape AS DOUBLE)) THEN CAST(rape AS DOUBLE) END) AS max,
           avg(CASE WHEN NOT isnan(CAST(rape AS DOUBLE)) THEN CAST(rape AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(rape AS DOUBLE)) THEN CAST(rape AS DOUBLE) END) AS std
    FROM d
