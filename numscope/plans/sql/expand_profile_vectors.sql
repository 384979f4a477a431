-- Indicator lists as twenty columns with a completeness flag.
SELECT district_id, year, CAST(indicators[1] AS DOUBLE) AS ind_0, CAST(indicators[2] AS DOUBLE) AS ind_1, CAST(indicators[3] AS DOUBLE) AS ind_2, CAST(indicators[4] AS DOUBLE) AS ind_3, CAST(indicators[5] AS DOUBLE) AS ind_4, CAST(indicators[6] AS DOUBLE) AS ind_5, CAST(indicators[7] AS DOUBLE) AS ind_6, CAST(indicators[8] AS DOUBLE) AS ind_7, CAST(indicators[9] AS DOUBLE) AS ind_8, CAST(indicators[10] AS DOUBLE) AS ind_9, CAST(indicators[11] AS DOUBLE) AS ind_10, CAST(indicators[12] AS DOUBLE) AS ind_11, CAST(indicators[13] AS DOUBLE) AS ind_12, CAST(indicators[14] AS DOUBLE) AS ind_13, CAST(indicators[15] AS DOUBLE) AS ind_14, CAST(indicators[16] AS DOUBLE) AS ind_15, CAST(indicators[17] AS DOUBLE) AS ind_16, CAST(indicators[18] AS DOUBLE) AS ind_17, CAST(indicators[19] AS DOUBLE) AS ind_18, CAST(indicators[20] AS DOUBLE) AS ind_19,
       CAST(coalesce(len(list_filter(indicators, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS n_values,
       coalesce(len(list_filter(indicators, lambda x: x IS NOT NULL)), 0) = 20 AS complete
FROM district_profiles
