-- Validity of every distinct record with the first failing rule.
SELECT record_id, reason IS NULL AS valid, reason
FROM (
    SELECT DISTINCT record_id, CASE
        WHEN murder IS NULL OR assault IS NULL OR urban_pop IS NULL OR rape IS NULL THEN 'null_feature'
        WHEN isnan(murder) OR isnan(rape) THEN 'nan_feature'
        WHEN murder < 0 OR assault < 0 OR urban_pop < 0 OR rape < 0 THEN 'negative'
        WHEN urban_pop > 100 THEN 'urban_pop_range'
    END AS reason
    FROM district_rates
) AS checked
