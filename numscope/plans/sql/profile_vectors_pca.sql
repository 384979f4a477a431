-- Loadings and explained variance of three components of the standardised indicator profiles.
WITH prof AS (SELECT district_id, year, indicators[1] AS x0, indicators[2] AS x1, indicators[3] AS x2, indicators[4] AS x3, indicators[5] AS x4, indicators[6] AS x5, indicators[7] AS x6, indicators[8] AS x7, indicators[9] AS x8, indicators[10] AS x9, indicators[11] AS x10, indicators[12] AS x11, indicators[13] AS x12, indicators[14] AS x13, indicators[15] AS x14, indicators[16] AS x15, indicators[17] AS x16, indicators[18] AS x17, indicators[19] AS x18, indicators[20] AS x19 FROM district_profiles WHERE indicators IS NOT NULL AND len(indicators) = 20 AND len(list_filter(indicators, lambda x: x IS NULL)) = 0),
zst AS (SELECT avg(x0) AS m0, coalesce(stddev_samp(x0), 0) AS s0, avg(x1) AS m1, coalesce(stddev_samp(x1), 0) AS s1, avg(x2) AS m2, coalesce(stddev_samp(x2), 0) AS s2, avg(x3) AS m3, coalesce(stddev_samp(x3), 0) AS s3, avg(x4) AS m4, coalesce(stddev_samp(x4), 0) AS s4, avg(x5) AS m5, coalesce(stddev_samp(x5), 0) AS s5, avg(x6) AS m6, coalesce(stddev_samp(x6), 0) AS s6, avg(x7) AS m7, coalesce(stddev_samp(x7), 0) AS s7, avg(x8) AS m8, coalesce(stddev_samp(x8), 0) AS s8, avg(x9) AS m9, coalesce(stddev_samp(x9), 0) AS s9, avg(x10) AS m10, coalesce(stddev_samp(x10), 0) AS s10, avg(x11) AS m11, coalesce(stddev_samp(x11), 0) AS s11, avg(x12) AS m12, coalesce(stddev_samp(x12), 0) AS s12, avg(x13) AS m13, coalesce(stddev_samp(x13), 0) AS s13, avg(x14) AS m14, coalesce(stddev_samp(x14), 0) AS s14, avg(x15) AS m15, coalesce(stddev_samp(x15), 0) AS s15, avg(x16) AS m16, coalesce(stddev_samp(x16), 0) AS s16, avg(x17) AS m17, coalesce(stddev_samp(x17), 0) AS s17, avg(x18) AS m18, coalesce(stddev_samp(x18), 0) AS s18, avg(x19) AS m19, coalesce(stddev_samp(x19), 0) AS s19 FROM prof),
zt AS (SELECT district_id, year, CASE WHEN s0 = 0 THEN 0.0 ELSE (x0 - m0) / s0 END AS z0, CASE WHEN s1 = 0 THEN 0.0 ELSE (x1 - m1) / s1 END AS z1, CASE WHEN s2 = 0 THEN 0.0 ELSE (x2 - m2) / s2 END AS z2, CASE WHEN s3 = 0 THEN 0.0 ELSE (x3 - m3) / s3 END AS z3, CASE WHEN s4 = 0 THEN 0.0 ELSE (x4 - m4) / s4 END AS z4, CASE WHEN s5 = 0 THEN 0.0 ELSE (x5 - m5) / s5 END AS z5, CASE WHEN s6 = 0 THEN 0.0 ELSE (x6 - m6) / s6 END AS z6, CASE WHEN s7 = 0 THEN 0.0 ELSE (x7 - m7) / s7 END AS z7, CASE WHEN s8 = 0 THEN 0.0 ELSE (x8 - m8) / s8 END AS z8, CASE WHEN s9 = 0 THEN 0.0 ELSE (x9 - m9) / s9 END AS z9, CASE WHEN s10 = 0 THEN 0.0 ELSE (x10 - m10) / s10 END AS z10, CASE WHEN s11 = 0 THEN 0.0 ELSE (x11 - m11) / s11 END AS z11, CASE WHEN s12 = 0 THEN 0.0 ELSE (x12 - m12) / s12 END AS z12, CASE WHEN s13 = 0 THEN 0.0 ELSE (x13 - m13) / s13 END AS z13, CASE WHEN s14 = 0 THEN 0.0 ELSE (x14 - m14) / s14 END AS z14, CASE WHEN s15 = 0 THEN 0.0 ELSE (x15 - m15) / s15 END AS z15, CASE WHEN s16 = 0 THEN 0.0 ELSE (x16 - m16) / s16 END AS z16, CASE WHEN s17 = 0 THEN 0.0 ELSE (x17 - m17) / s17 END AS z17, CASE WHEN s18 = 0 THEN 0.0 ELSE (x18 - m18) / s18 END AS z18, CASE WHEN s19 = 0 THEN 0.0 ELSE (x19 - m19) / s19 END AS z19 FROM prof, zst),
cov0 AS MATERIALIZED (
    SELECT 0 AS i, 0 AS j, covar_samp(z0, z0) AS v FROM zt UNION ALL
    SELECT 0 AS i, 1 AS j, covar_samp(z0, z1) AS v FROM zt UNION ALL
    SELECT 0 AS i, 2 AS j, covar_samp(z0, z2) AS v FROM zt UNION ALL
    SELECT 0 AS i, 3 AS j, covar_samp(z0, z3) AS v FROM zt UNION ALL
    SELECT 0 AS i, 4 AS j, covar_samp(z0, z4) AS v FROM zt UNION ALL
    SELECT 0 AS i, 5 AS j, covar_samp(z0, z5) AS v FROM zt UNION ALL
    SELECT 0 AS i, 6 AS j, covar_samp(z0, z6) AS v FROM zt UNION ALL
    SELECT 0 AS i, 7 AS j, covar_samp(z0, z7) AS v FROM zt UNION ALL
    SELECT 0 AS i, 8 AS j, covar_samp(z0, z8) AS v FROM zt UNION ALL
    SELECT 0 AS i, 9 AS j, covar_samp(z0, z9) AS v FROM zt UNION ALL
    SELECT 0 AS i, 10 AS j, covar_samp(z0, z10) AS v FROM zt UNION ALL
    SELECT 0 AS i, 11 AS j, covar_samp(z0, z11) AS v FROM zt UNION ALL
    SELECT 0 AS i, 12 AS j, covar_samp(z0, z12) AS v FROM zt UNION ALL
    SELECT 0 AS i, 13 AS j, covar_samp(z0, z13) AS v FROM zt UNION ALL
    SELECT 0 AS i, 14 AS j, covar_samp(z0, z14) AS v FROM zt UNION ALL
    SELECT 0 AS i, 15 AS j, covar_samp(z0, z15) AS v FROM zt UNION ALL
    SELECT 0 AS i, 16 AS j, covar_samp(z0, z16) AS v FROM zt UNION ALL
    SELECT 0 AS i, 17 AS j, covar_samp(z0, z17) AS v FROM zt UNION ALL
    SELECT 0 AS i, 18 AS j, covar_samp(z0, z18) AS v FROM zt UNION ALL
    SELECT 0 AS i, 19 AS j, covar_samp(z0, z19) AS v FROM zt UNION ALL
    SELECT 1 AS i, 0 AS j, covar_samp(z1, z0) AS v FROM zt UNION ALL
    SELECT 1 AS i, 1 AS j, covar_samp(z1, z1) AS v FROM zt UNION ALL
    SELECT 1 AS i, 2 AS j, covar_samp(z1, z2) AS v FROM zt UNION ALL
    SELECT 1 AS i, 3 AS j, covar_samp(z1, z3) AS v FROM zt UNION ALL
    SELECT 1 AS i, 4 AS j, covar_samp(z1, z4) AS v FROM zt UNION ALL
    SELECT 1 AS i, 5 AS j, covar_samp(z1, z5) AS v FROM zt UNION ALL
    SELECT 1 AS i, 6 AS j, covar_samp(z1, z6) AS v FROM zt UNION ALL
    SELECT 1 AS i, 7 AS j, covar_samp(z1, z7) AS v FROM zt UNION ALL
    SELECT 1 AS i, 8 AS j, covar_samp(z1, z8) AS v FROM zt UNION ALL
    SELECT 1 AS i, 9 AS j, covar_samp(z1, z9) AS v FROM zt UNION ALL
    SELECT 1 AS i, 10 AS j, covar_samp(z1, z10) AS v FROM zt UNION ALL
    SELECT 1 AS i, 11 AS j, covar_samp(z1, z11) AS v FROM zt UNION ALL
    SELECT 1 AS i, 12 AS j, covar_samp(z1, z12) AS v FROM zt UNION ALL
    SELECT 1 AS i, 13 AS j, covar_samp(z1, z13) AS v FROM zt UNION ALL
    SELECT 1 AS i, 14 AS j, covar_samp(z1, z14) AS v FROM zt UNION ALL
    SELECT 1 AS i, 15 AS j, covar_samp(z1, z15) AS v FROM zt UNION ALL
    SELECT 1 AS i, 16 AS j, covar_samp(z1, z16) AS v FROM zt UNION ALL
    SELECT 1 AS i, 17 AS j, covar_samp(z1, z17) AS v FROM zt UNION ALL
    SELECT 1 AS i, 18 AS j, covar_samp(z1, z18) AS v FROM zt UNION ALL
    SELECT 1 AS i, 19 AS j, covar_samp(z1, z19) AS v FROM zt UNION ALL
    SELECT 2 AS i, 0 AS j, covar_samp(z2, z0) AS v FROM zt UNION ALL
    SELECT 2 AS i, 1 AS j, covar_samp(z2, z1) AS v FROM zt UNION ALL
    SELECT 2 AS i, 2 AS j, covar_samp(z2, z2) AS v FROM zt UNION ALL
    SELECT 2 AS i, 3 AS j, covar_samp(z2, z3) AS v FROM zt UNION ALL
    SELECT 2 AS i, 4 AS j, covar_samp(z2, z4) AS v FROM zt UNION ALL
    SELECT 2 AS i, 5 AS j, covar_samp(z2, z5) AS v FROM zt UNION ALL
    SELECT 2 AS i, 6 AS j, covar_samp(z2, z6) AS v FROM zt UNION ALL
    SELECT 2 AS i, 7 AS j, covar_samp(z2, z7) AS v FROM zt UNION ALL
    SELECT 2 AS i, 8 AS j, covar_samp(z2, z8) AS v FROM zt UNION ALL
    SELECT 2 AS i, 9 AS j, covar_samp(z2, z9) AS v FROM zt UNION ALL
    SELECT 2 AS i, 10 AS j, covar_samp(z2, z10) AS v FROM zt UNION ALL
    SELECT 2 AS i, 11 AS j, covar_samp(z2, z11) AS v FROM zt UNION ALL
    SELECT 2 AS i, 12 AS j, covar_samp(z2, z12) AS v FROM zt UNION ALL
    SELECT 2 AS i, 13 AS j, covar_samp(z2, z13) AS v FROM zt UNION ALL
    SELECT 2 AS i, 14 AS j, covar_samp(z2, z14) AS v FROM zt UNION ALL
    SELECT 2 AS i, 15 AS j, covar_samp(z2, z15) AS v FROM zt UNION ALL
    SELECT 2 AS i, 16 AS j, covar_samp(z2, z16) AS v FROM zt UNION ALL
    SELECT 2 AS i, 17 AS j, covar_samp(z2, z17) AS v FROM zt UNION ALL
    SELECT 2 AS i, 18 AS j, covar_samp(z2, z18) AS v FROM zt UNION ALL
    SELECT 2 AS i, 19 AS j, covar_samp(z2, z19) AS v FROM zt UNION ALL
    SELECT 3 AS i, 0 AS j, covar_samp(z3, z0) AS v FROM zt UNION ALL
    SELECT 3 AS i, 1 AS j, covar_samp(z3, z1) AS v FROM zt UNION ALL
    SELECT 3 AS i, 2 AS j, covar_samp(z3, z2) AS v FROM zt UNION ALL
    SELECT 3 AS i, 3 AS j, covar_samp(z3, z3) AS v FROM zt UNION ALL
    SELECT 3 AS i, 4 AS j, covar_samp(z3, z4) AS v FROM zt UNION ALL
    SELECT 3 AS i, 5 AS j, covar_samp(z3, z5) AS v FROM zt UNION ALL
    SELECT 3 AS i, 6 AS j, covar_samp(z3, z6) AS v FROM zt UNION ALL
    SELECT 3 AS i, 7 AS j, covar_samp(z3, z7) AS v FROM zt UNION ALL
    SELECT 3 AS i, 8 AS j, covar_samp(z3, z8) AS v FROM zt UNION ALL
    SELECT 3 AS i, 9 AS j, covar_samp(z3, z9) AS v FROM zt UNION ALL
    SELECT 3 AS i, 10 AS j, covar_samp(z3, z10) AS v FROM zt UNION ALL
    SELECT 3 AS i, 11 AS j, covar_samp(z3, z11) AS v FROM zt UNION ALL
    SELECT 3 AS i, 12 AS j, covar_samp(z3, z12) AS v FROM zt UNION ALL
    SELECT 3 AS i, 13 AS j, covar_samp(z3, z13) AS v FROM zt UNION ALL
    SELECT 3 AS i, 14 AS j, covar_samp(z3, z14) AS v FROM zt UNION ALL
    SELECT 3 AS i, 15 AS j, covar_samp(z3, z15) AS v FROM zt UNION ALL
    SELECT 3 AS i, 16 AS j, covar_samp(z3, z16) AS v FROM zt UNION ALL
    SELECT 3 AS i, 17 AS j, covar_samp(z3, z17) AS v FROM zt UNION ALL
    SELECT 3 AS i, 18 AS j, covar_samp(z3, z18) AS v FROM zt UNION ALL
    SELECT 3 AS i, 19 AS j, covar_samp(z3, z19) AS v FROM zt UNION ALL
    SELECT 4 AS i, 0 AS j, covar_samp(z4, z0) AS v FROM zt UNION ALL
    SELECT 4 AS i, 1 AS j, covar_samp(z4, z1) AS v FROM zt UNION ALL
    SELECT 4 AS i, 2 AS j, covar_samp(z4, z2) AS v FROM zt UNION ALL
    SELECT 4 AS i, 3 AS j, covar_samp(z4, z3) AS v FROM zt UNION ALL
    SELECT 4 AS i, 4 AS j, covar_samp(z4, z4) AS v FROM zt UNION ALL
    SELECT 4 AS i, 5 AS j, covar_samp(z4, z5) AS v FROM zt UNION ALL
    SELECT 4 AS i, 6 AS j, covar_samp(z4, z6) AS v FROM zt UNION ALL
    SELECT 4 AS i, 7 AS j, covar_samp(z4, z7) AS v FROM zt UNION ALL
    SELECT 4 AS i, 8 AS j, covar_samp(z4, z8) AS v FROM zt UNION ALL
    SELECT 4 AS i, 9 AS j, covar_samp(z4, z9) AS v FROM zt UNION ALL
    SELECT 4 AS i, 10 AS j, covar_samp(z4, z10) AS v FROM zt UNION ALL
    SELECT 4 AS i, 11 AS j, covar_samp(z4, z11) AS v FROM zt UNION ALL
    SELECT 4 AS i, 12 AS j, covar_samp(z4, z12) AS v FROM zt UNION ALL
    SELECT 4 AS i, 13 AS j, covar_samp(z4, z13) AS v FROM zt UNION ALL
    SELECT 4 AS i, 14 AS j, covar_samp(z4, z14) AS v FROM zt UNION ALL
    SELECT 4 AS i, 15 AS j, covar_samp(z4, z15) AS v FROM zt UNION ALL
    SELECT 4 AS i, 16 AS j, covar_samp(z4, z16) AS v FROM zt UNION ALL
    SELECT 4 AS i, 17 AS j, covar_samp(z4, z17) AS v FROM zt UNION ALL
    SELECT 4 AS i, 18 AS j, covar_samp(z4, z18) AS v FROM zt UNION ALL
    SELECT 4 AS i, 19 AS j, covar_samp(z4, z19) AS v FROM zt UNION ALL
    SELECT 5 AS i, 0 AS j, covar_samp(z5, z0) AS v FROM zt UNION ALL
    SELECT 5 AS i, 1 AS j, covar_samp(z5, z1) AS v FROM zt UNION ALL
    SELECT 5 AS i, 2 AS j, covar_samp(z5, z2) AS v FROM zt UNION ALL
    SELECT 5 AS i, 3 AS j, covar_samp(z5, z3) AS v FROM zt UNION ALL
    SELECT 5 AS i, 4 AS j, covar_samp(z5, z4) AS v FROM zt UNION ALL
    SELECT 5 AS i, 5 AS j, covar_samp(z5, z5) AS v FROM zt UNION ALL
    SELECT 5 AS i, 6 AS j, covar_samp(z5, z6) AS v FROM zt UNION ALL
    SELECT 5 AS i, 7 AS j, covar_samp(z5, z7) AS v FROM zt UNION ALL
    SELECT 5 AS i, 8 AS j, covar_samp(z5, z8) AS v FROM zt UNION ALL
    SELECT 5 AS i, 9 AS j, covar_samp(z5, z9) AS v FROM zt UNION ALL
    SELECT 5 AS i, 10 AS j, covar_samp(z5, z10) AS v FROM zt UNION ALL
    SELECT 5 AS i, 11 AS j, covar_samp(z5, z11) AS v FROM zt UNION ALL
    SELECT 5 AS i, 12 AS j, covar_samp(z5, z12) AS v FROM zt UNION ALL
    SELECT 5 AS i, 13 AS j, covar_samp(z5, z13) AS v FROM zt UNION ALL
    SELECT 5 AS i, 14 AS j, covar_samp(z5, z14) AS v FROM zt UNION ALL
    SELECT 5 AS i, 15 AS j, covar_samp(z5, z15) AS v FROM zt UNION ALL
    SELECT 5 AS i, 16 AS j, covar_samp(z5, z16) AS v FROM zt UNION ALL
    SELECT 5 AS i, 17 AS j, covar_samp(z5, z17) AS v FROM zt UNION ALL
    SELECT 5 AS i, 18 AS j, covar_samp(z5, z18) AS v FROM zt UNION ALL
    SELECT 5 AS i, 19 AS j, covar_samp(z5, z19) AS v FROM zt UNION ALL
    SELECT 6 AS i, 0 AS j, covar_samp(z6, z0) AS v FROM zt UNION ALL
    SELECT 6 AS i, 1 AS j, covar_samp(z6, z1) AS v FROM zt UNION ALL
    SELECT 6 AS i, 2 AS j, covar_samp(z6, z2) AS v FROM zt UNION ALL
    SELECT 6 AS i, 3 AS j, covar_samp(z6, z3) AS v FROM zt UNION ALL
    SELECT 6 AS i, 4 AS j, covar_samp(z6, z4) AS v FROM zt UNION ALL
    SELECT 6 AS i, 5 AS j, covar_samp(z6, z5) AS v FROM zt UNION ALL
    SELECT 6 AS i, 6 AS j, covar_samp(z6, z6) AS v FROM zt UNION ALL
    SELECT 6 AS i, 7 AS j, covar_samp(z6, z7) AS v FROM zt UNION ALL
    SELECT 6 AS i, 8 AS j, covar_samp(z6, z8) AS v FROM zt UNION ALL
    SELECT 6 AS i, 9 AS j, covar_samp(z6, z9) AS v FROM zt UNION ALL
    SELECT 6 AS i, 10 AS j, covar_samp(z6, z10) AS v FROM zt UNION ALL
    SELECT 6 AS i, 11 AS j, covar_samp(z6, z11) AS v FROM zt UNION ALL
    SELECT 6 AS i, 12 AS j, covar_samp(z6, z12) AS v FROM zt UNION ALL
    SELECT 6 AS i, 13 AS j, covar_samp(z6, z13) AS v FROM zt UNION ALL
    SELECT 6 AS i, 14 AS j, covar_samp(z6, z14) AS v FROM zt UNION ALL
    SELECT 6 AS i, 15 AS j, covar_samp(z6, z15) AS v FROM zt UNION ALL
    SELECT 6 AS i, 16 AS j, covar_samp(z6, z16) AS v FROM zt UNION ALL
    SELECT 6 AS i, 17 AS j, covar_samp(z6, z17) AS v FROM zt UNION ALL
    SELECT 6 AS i, 18 AS j, covar_samp(z6, z18) AS v FROM zt UNION ALL
    SELECT 6 AS i, 19 AS j, covar_samp(z6, z19) AS v FROM zt UNION ALL
    SELECT 7 AS i, 0 AS j, covar_samp(z7, z0) AS v FROM zt UNION ALL
    SELECT 7 AS i, 1 AS j, covar_samp(z7, z1) AS v FROM zt UNION ALL
    SELECT 7 AS i, 2 AS j, covar_samp(z7, z2) AS v FROM zt UNION ALL
    SELECT 7 AS i, 3 AS j, covar_samp(z7, z3) AS v FROM zt UNION ALL
    SELECT 7 AS i, 4 AS j, covar_samp(z7, z4) AS v FROM zt UNION ALL
    SELECT 7 AS i, 5 AS j, covar_samp(z7, z5) AS v FROM zt UNION ALL
    SELECT 7 AS i, 6 AS j, covar_samp(z7, z6) AS v FROM zt UNION ALL
    SELECT 7 AS i, 7 AS j, covar_samp(z7, z7) AS v FROM zt UNION ALL
    SELECT 7 AS i, 8 AS j, covar_samp(z7, z8) AS v FROM zt UNION ALL
    SELECT 7 AS i, 9 AS j, covar_samp(z7, z9) AS v FROM zt UNION ALL
    SELECT 7 AS i, 10 AS j, covar_samp(z7, z10) AS v FROM zt UNION ALL
    SELECT 7 AS i, 11 AS j, covar_samp(z7, z11) AS v FROM zt UNION ALL
    SELECT 7 AS i, 12 AS j, covar_samp(z7, z12) AS v FROM zt UNION ALL
    SELECT 7 AS i, 13 AS j, covar_samp(z7, z13) AS v FROM zt UNION ALL
    SELECT 7 AS i, 14 AS j, covar_samp(z7, z14) AS v FROM zt UNION ALL
    SELECT 7 AS i, 15 AS j, covar_samp(z7, z15) AS v FROM zt UNION ALL
    SELECT 7 AS i, 16 AS j, covar_samp(z7, z16) AS v FROM zt UNION ALL
    SELECT 7 AS i, 17 AS j, covar_samp(z7, z17) AS v FROM zt UNION ALL
    SELECT 7 AS i, 18 AS j, covar_samp(z7, z18) AS v FROM zt UNION ALL
    SELECT 7 AS i, 19 AS j, covar_samp(z7, z19) AS v FROM zt UNION ALL
    SELECT 8 AS i, 0 AS j, covar_samp(z8, z0) AS v FROM zt UNION ALL
    SELECT 8 AS i, 1 AS j, covar_samp(z8, z1) AS v FROM zt UNION ALL
    SELECT 8 AS i, 2 AS j, covar_samp(z8, z2) AS v FROM zt UNION ALL
    SELECT 8 AS i, 3 AS j, covar_samp(z8, z3) AS v FROM zt UNION ALL
    SELECT 8 AS i, 4 AS j, covar_samp(z8, z4) AS v FROM zt UNION ALL
    SELECT 8 AS i, 5 AS j, covar_samp(z8, z5) AS v FROM zt UNION ALL
    SELECT 8 AS i, 6 AS j, covar_samp(z8, z6) AS v FROM zt UNION ALL
    SELECT 8 AS i, 7 AS j, covar_samp(z8, z7) AS v FROM zt UNION ALL
    SELECT 8 AS i, 8 AS j, covar_samp(z8, z8) AS v FROM zt UNION ALL
    SELECT 8 AS i, 9 AS j, covar_samp(z8, z9) AS v FROM zt UNION ALL
    SELECT 8 AS i, 10 AS j, covar_samp(z8, z10) AS v FROM zt UNION ALL
    SELECT 8 AS i, 11 AS j, covar_samp(z8, z11) AS v FROM zt UNION ALL
    SELECT 8 AS i, 12 AS j, covar_samp(z8, z12) AS v FROM zt UNION ALL
    SELECT 8 AS i, 13 AS j, covar_samp(z8, z13) AS v FROM zt UNION ALL
    SELECT 8 AS i, 14 AS j, covar_samp(z8, z14) AS v FROM zt UNION ALL
    SELECT 8 AS i, 15 AS j, covar_samp(z8, z15) AS v FROM zt UNION ALL
    SELECT 8 AS i, 16 AS j, covar_samp(z8, z16) AS v FROM zt UNION ALL
    SELECT 8 AS i, 17 AS j, covar_samp(z8, z17) AS v FROM zt UNION ALL
    SELECT 8 AS i, 18 AS j, covar_samp(z8, z18) AS v FROM zt UNION ALL
    SELECT 8 AS i, 19 AS j, covar_samp(z8, z19) AS v FROM zt UNION ALL
    SELECT 9 AS i, 0 AS j, covar_samp(z9, z0) AS v FROM zt UNION ALL
    SELECT 9 AS i, 1 AS j, covar_samp(z9, z1) AS v FROM zt UNION ALL
    SELECT 9 AS i, 2 AS j, covar_samp(z9, z2) AS v FROM zt UNION ALL
    SELECT 9 AS i, 3 AS j, covar_samp(z9, z3) AS v FROM zt UNION ALL
    SELECT 9 AS i, 4 AS j, covar_samp(z9, z4) AS v FROM zt UNION ALL
    SELECT 9 AS i, 5 AS j, covar_samp(z9, z5) AS v FROM zt UNION ALL
    SELECT 9 AS i, 6 AS j, covar_samp(z9, z6) AS v FROM zt UNION ALL
    SELECT 9 AS i, 7 AS j, covar_samp(z9, z7) AS v FROM zt UNION ALL
    SELECT 9 AS i, 8 AS j, covar_samp(z9, z8) AS v FROM zt UNION ALL
    SELECT 9 AS i, 9 AS j, covar_samp(z9, z9) AS v FROM zt UNION ALL
    SELECT 9 AS i, 10 AS j, covar_samp(z9, z10) AS v FROM zt UNION ALL
    SELECT 9 AS i, 11 AS j, covar_samp(z9, z11) AS v FROM zt UNION ALL
    SELECT 9 AS i, 12 AS j, covar_samp(z9, z12) AS v FROM zt UNION ALL
    SELECT 9 AS i, 13 AS j, covar_samp(z9, z13) AS v FROM zt UNION ALL
    SELECT 9 AS i, 14 AS j, covar_samp(z9, z14) AS v FROM zt UNION ALL
    SELECT 9 AS i, 15 AS j, covar_samp(z9, z15) AS v FROM zt UNION ALL
    SELECT 9 AS i, 16 AS j, covar_samp(z9, z16) AS v FROM zt UNION ALL
    SELECT 9 AS i, 17 AS j, covar_samp(z9, z17) AS v FROM zt UNION ALL
    SELECT 9 AS i, 18 AS j, covar_samp(z9, z18) AS v FROM zt UNION ALL
    SELECT 9 AS i, 19 AS j, covar_samp(z9, z19) AS v FROM zt UNION ALL
    SELECT 10 AS i, 0 AS j, covar_samp(z10, z0) AS v FROM zt UNION ALL
    SELECT 10 AS i, 1 AS j, covar_samp(z10, z1) AS v FROM zt UNION ALL
    SELECT 10 AS i, 2 AS j, covar_samp(z10, z2) AS v FROM zt UNION ALL
    SELECT 10 AS i, 3 AS j, covar_samp(z10, z3) AS v FROM zt UNION ALL
    SELECT 10 AS i, 4 AS j, covar_samp(z10, z4) AS v FROM zt UNION ALL
    SELECT 10 AS i, 5 AS j, covar_samp(z10, z5) AS v FROM zt UNION ALL
    SELECT 10 AS i, 6 AS j, covar_samp(z10, z6) AS v FROM zt UNION ALL
    SELECT 10 AS i, 7 AS j, covar_samp(z10, z7) AS v FROM zt UNION ALL
    SELECT 10 AS i, 8 AS j, covar_samp(z10, z8) AS v FROM zt UNION ALL
    SELECT 10 AS i, 9 AS j, covar_samp(z10, z9) AS v FROM zt UNION ALL
    SELECT 10 AS i, 10 AS j, covar_samp(z10, z10) AS v FROM zt UNION ALL
    SELECT 10 AS i, 11 AS j, covar_samp(z10, z11) AS v FROM zt UNION ALL
    SELECT 10 AS i, 12 AS j, covar_samp(z10, z12) AS v FROM zt UNION ALL
    SELECT 10 AS i, 13 AS j, covar_samp(z10, z13) AS v FROM zt UNION ALL
    SELECT 10 AS i, 14 AS j, covar_samp(z10, z14) AS v FROM zt UNION ALL
    SELECT 10 AS i, 15 AS j, covar_samp(z10, z15) AS v FROM zt UNION ALL
    SELECT 10 AS i, 16 AS j, covar_samp(z10, z16) AS v FROM zt UNION ALL
    SELECT 10 AS i, 17 AS j, covar_samp(z10, z17) AS v FROM zt UNION ALL
    SELECT 10 AS i, 18 AS j, covar_samp(z10, z18) AS v FROM zt UNION ALL
    SELECT 10 AS i, 19 AS j, covar_samp(z10, z19) AS v FROM zt UNION ALL
    SELECT 11 AS i, 0 AS j, covar_samp(z11, z0) AS v FROM zt UNION ALL
    SELECT 11 AS i, 1 AS j, covar_samp(z11, z1) AS v FROM zt UNION ALL
    SELECT 11 AS i, 2 AS j, covar_samp(z11, z2) AS v FROM zt UNION ALL
    SELECT 11 AS i, 3 AS j, covar_samp(z11, z3) AS v FROM zt UNION ALL
    SELECT 11 AS i, 4 AS j, covar_samp(z11, z4) AS v FROM zt UNION ALL
    SELECT 11 AS i, 5 AS j, covar_samp(z11, z5) AS v FROM zt UNION ALL
    SELECT 11 AS i, 6 AS j, covar_samp(z11, z6) AS v FROM zt UNION ALL
    SELECT 11 AS i, 7 AS j, covar_samp(z11, z7) AS v FROM zt UNION ALL
    SELECT 11 AS i, 8 AS j, covar_samp(z11, z8) AS v FROM zt UNION ALL
    SELECT 11 AS i, 9 AS j, covar_samp(z11, z9) AS v FROM zt UNION ALL
    SELECT 11 AS i, 10 AS j, covar_samp(z11, z10) AS v FROM zt UNION ALL
    SELECT 11 AS i, 11 AS j, covar_samp(z11, z11) AS v FROM zt UNION ALL
    SELECT 11 AS i, 12 AS j, covar_samp(z11, z12) AS v FROM zt UNION ALL
    SELECT 11 AS i, 13 AS j, covar_samp(z11, z13) AS v FROM zt UNION ALL
    SELECT 11 AS i, 14 AS j, covar_samp(z11, z14) AS v FROM zt UNION ALL
    SELECT 11 AS i, 15 AS j, covar_samp(z11, z15) AS v FROM zt UNION ALL
    SELECT 11 AS i, 16 AS j, covar_samp(z11, z16) AS v FROM zt UNION ALL
    SELECT 11 AS i, 17 AS j, covar_samp(z11, z17) AS v FROM zt UNION ALL
    SELECT 11 AS i, 18 AS j, covar_samp(z11, z18) AS v FROM zt UNION ALL
    SELECT 11 AS i, 19 AS j, covar_samp(z11, z19) AS v FROM zt UNION ALL
    SELECT 12 AS i, 0 AS j, covar_samp(z12, z0) AS v FROM zt UNION ALL
    SELECT 12 AS i, 1 AS j, covar_samp(z12, z1) AS v FROM zt UNION ALL
    SELECT 12 AS i, 2 AS j, covar_samp(z12, z2) AS v FROM zt UNION ALL
    SELECT 12 AS i, 3 AS j, covar_samp(z12, z3) AS v FROM zt UNION ALL
    SELECT 12 AS i, 4 AS j, covar_samp(z12, z4) AS v FROM zt UNION ALL
    SELECT 12 AS i, 5 AS j, covar_samp(z12, z5) AS v FROM zt UNION ALL
    SELECT 12 AS i, 6 AS j, covar_samp(z12, z6) AS v FROM zt UNION ALL
    SELECT 12 AS i, 7 AS j, covar_samp(z12, z7) AS v FROM zt UNION ALL
    SELECT 12 AS i, 8 AS j, covar_samp(z12, z8) AS v FROM zt UNION ALL
    SELECT 12 AS i, 9 AS j, covar_samp(z12, z9) AS v FROM zt UNION ALL
    SELECT 12 AS i, 10 AS j, covar_samp(z12, z10) AS v FROM zt UNION ALL
    SELECT 12 AS i, 11 AS j, covar_samp(z12, z11) AS v FROM zt UNION ALL
    SELECT 12 AS i, 12 AS j, covar_samp(z12, z12) AS v FROM zt UNION ALL
    SELECT 12 AS i, 13 AS j, covar_samp(z12, z13) AS v FROM zt UNION ALL
    SELECT 12 AS i, 14 AS j, covar_samp(z12, z14) AS v FROM zt UNION ALL
    SELECT 12 AS i, 15 AS j, covar_samp(z12, z15) AS v FROM zt UNION ALL
    SELECT 12 AS i, 16 AS j, covar_samp(z12, z16) AS v FROM zt UNION ALL
    SELECT 12 AS i, 17 AS j, covar_samp(z12, z17) AS v FROM zt UNION ALL
    SELECT 12 AS i, 18 AS j, covar_samp(z12, z18) AS v FROM zt UNION ALL
    SELECT 12 AS i, 19 AS j, covar_samp(z12, z19) AS v FROM zt UNION ALL
    SELECT 13 AS i, 0 AS j, covar_samp(z13, z0) AS v FROM zt UNION ALL
    SELECT 13 AS i, 1 AS j, covar_samp(z13, z1) AS v FROM zt UNION ALL
    SELECT 13 AS i, 2 AS j, covar_samp(z13, z2) AS v FROM zt UNION ALL
    SELECT 13 AS i, 3 AS j, covar_samp(z13, z3) AS v FROM zt UNION ALL
    SELECT 13 AS i, 4 AS j, covar_samp(z13, z4) AS v FROM zt UNION ALL
    SELECT 13 AS i, 5 AS j, covar_samp(z13, z5) AS v FROM zt UNION ALL
    SELECT 13 AS i, 6 AS j, covar_samp(z13, z6) AS v FROM zt UNION ALL
    SELECT 13 AS i, 7 AS j, covar_samp(z13, z7) AS v FROM zt UNION ALL
    SELECT 13 AS i, 8 AS j, covar_samp(z13, z8) AS v FROM zt UNION ALL
    SELECT 13 AS i, 9 AS j, covar_samp(z13, z9) AS v FROM zt UNION ALL
    SELECT 13 AS i, 10 AS j, covar_samp(z13, z10) AS v FROM zt UNION ALL
    SELECT 13 AS i, 11 AS j, covar_samp(z13, z11) AS v FROM zt UNION ALL
    SELECT 13 AS i, 12 AS j, covar_samp(z13, z12) AS v FROM zt UNION ALL
    SELECT 13 AS i, 13 AS j, covar_samp(z13, z13) AS v FROM zt UNION ALL
    SELECT 13 AS i, 14 AS j, covar_samp(z13, z14) AS v FROM zt UNION ALL
    SELECT 13 AS i, 15 AS j, covar_samp(z13, z15) AS v FROM zt UNION ALL
    SELECT 13 AS i, 16 AS j, covar_samp(z13, z16) AS v FROM zt UNION ALL
    SELECT 13 AS i, 17 AS j, covar_samp(z13, z17) AS v FROM zt UNION ALL
    SELECT 13 AS i, 18 AS j, covar_samp(z13, z18) AS v FROM zt UNION ALL
    SELECT 13 AS i, 19 AS j, covar_samp(z13, z19) AS v FROM zt UNION ALL
    SELECT 14 AS i, 0 AS j, covar_samp(z14, z0) AS v FROM zt UNION ALL
    SELECT 14 AS i, 1 AS j, covar_samp(z14, z1) AS v FROM zt UNION ALL
    SELECT 14 AS i, 2 AS j, covar_samp(z14, z2) AS v FROM zt UNION ALL
    SELECT 14 AS i, 3 AS j, covar_samp(z14, z3) AS v FROM zt UNION ALL
    SELECT 14 AS i, 4 AS j, covar_samp(z14, z4) AS v FROM zt UNION ALL
    SELECT 14 AS i, 5 AS j, covar_samp(z14, z5) AS v FROM zt UNION ALL
    SELECT 14 AS i, 6 AS j, covar_samp(z14, z6) AS v FROM zt UNION ALL
    SELECT 14 AS i, 7 AS j, covar_samp(z14, z7) AS v FROM zt UNION ALL
    SELECT 14 AS i, 8 AS j, covar_samp(z14, z8) AS v FROM zt UNION ALL
    SELECT 14 AS i, 9 AS j, covar_samp(z14, z9) AS v FROM zt UNION ALL
    SELECT 14 AS i, 10 AS j, covar_samp(z14, z10) AS v FROM zt UNION ALL
    SELECT 14 AS i, 11 AS j, covar_samp(z14, z11) AS v FROM zt UNION ALL
    SELECT 14 AS i, 12 AS j, covar_samp(z14, z12) AS v FROM zt UNION ALL
    SELECT 14 AS i, 13 AS j, covar_samp(z14, z13) AS v FROM zt UNION ALL
    SELECT 14 AS i, 14 AS j, covar_samp(z14, z14) AS v FROM zt UNION ALL
    SELECT 14 AS i, 15 AS j, covar_samp(z14, z15) AS v FROM zt UNION ALL
    SELECT 14 AS i, 16 AS j, covar_samp(z14, z16) AS v FROM zt UNION ALL
    SELECT 14 AS i, 17 AS j, covar_samp(z14, z17) AS v FROM zt UNION ALL
    SELECT 14 AS i, 18 AS j, covar_samp(z14, z18) AS v FROM zt UNION ALL
    SELECT 14 AS i, 19 AS j, covar_samp(z14, z19) AS v FROM zt UNION ALL
    SELECT 15 AS i, 0 AS j, covar_samp(z15, z0) AS v FROM zt UNION ALL
    SELECT 15 AS i, 1 AS j, covar_samp(z15, z1) AS v FROM zt UNION ALL
    SELECT 15 AS i, 2 AS j, covar_samp(z15, z2) AS v FROM zt UNION ALL
    SELECT 15 AS i, 3 AS j, covar_samp(z15, z3) AS v FROM zt UNION ALL
    SELECT 15 AS i, 4 AS j, covar_samp(z15, z4) AS v FROM zt UNION ALL
    SELECT 15 AS i, 5 AS j, covar_samp(z15, z5) AS v FROM zt UNION ALL
    SELECT 15 AS i, 6 AS j, covar_samp(z15, z6) AS v FROM zt UNION ALL
    SELECT 15 AS i, 7 AS j, covar_samp(z15, z7) AS v FROM zt UNION ALL
    SELECT 15 AS i, 8 AS j, covar_samp(z15, z8) AS v FROM zt UNION ALL
    SELECT 15 AS i, 9 AS j, covar_samp(z15, z9) AS v FROM zt UNION ALL
    SELECT 15 AS i, 10 AS j, covar_samp(z15, z10) AS v FROM zt UNION ALL
    SELECT 15 AS i, 11 AS j, covar_samp(z15, z11) AS v FROM zt UNION ALL
    SELECT 15 AS i, 12 AS j, covar_samp(z15, z12) AS v FROM zt UNION ALL
    SELECT 15 AS i, 13 AS j, covar_samp(z15, z13) AS v FROM zt UNION ALL
    SELECT 15 AS i, 14 AS j, covar_samp(z15, z14) AS v FROM zt UNION ALL
    SELECT 15 AS i, 15 AS j, covar_samp(z15, z15) AS v FROM zt UNION ALL
    SELECT 15 AS i, 16 AS j, covar_samp(z15, z16) AS v FROM zt UNION ALL
    SELECT 15 AS i, 17 AS j, covar_samp(z15, z17) AS v FROM zt UNION ALL
    SELECT 15 AS i, 18 AS j, covar_samp(z15, z18) AS v FROM zt UNION ALL
    SELECT 15 AS i, 19 AS j, covar_samp(z15, z19) AS v FROM zt UNION ALL
    SELECT 16 AS i, 0 AS j, covar_samp(z16, z0) AS v FROM zt UNION ALL
    SELECT 16 AS i, 1 AS j, covar_samp(z16, z1) AS v FROM zt UNION ALL
    SELECT 16 AS i, 2 AS j, covar_samp(z16, z2) AS v FROM zt UNION ALL
    SELECT 16 AS i, 3 AS j, covar_samp(z16, z3) AS v FROM zt UNION ALL
    SELECT 16 AS i, 4 AS j, covar_samp(z16, z4) AS v FROM zt UNION ALL
    SELECT 16 AS i, 5 AS j, covar_samp(z16, z5) AS v FROM zt UNION ALL
    SELECT 16 AS i, 6 AS j, covar_samp(z16, z6) AS v FROM zt UNION ALL
    SELECT 16 AS i, 7 AS j, covar_samp(z16, z7) AS v FROM zt UNION ALL
    SELECT 16 AS i, 8 AS j, covar_samp(z16, z8) AS v FROM zt UNION ALL
    SELECT 16 AS i, 9 AS j, covar_samp(z16, z9) AS v FROM zt UNION ALL
    SELECT 16 AS i, 10 AS j, covar_samp(z16, z10) AS v FROM zt UNION ALL
    SELECT 16 AS i, 11 AS j, covar_samp(z16, z11) AS v FROM zt UNION ALL
    SELECT 16 AS i, 12 AS j, covar_samp(z16, z12) AS v FROM zt UNION ALL
    SELECT 16 AS i, 13 AS j, covar_samp(z16, z13) AS v FROM zt UNION ALL
    SELECT 16 AS i, 14 AS j, covar_samp(z16, z14) AS v FROM zt UNION ALL
    SELECT 16 AS i, 15 AS j, covar_samp(z16, z15) AS v FROM zt UNION ALL
    SELECT 16 AS i, 16 AS j, covar_samp(z16, z16) AS v FROM zt UNION ALL
    SELECT 16 AS i, 17 AS j, covar_samp(z16, z17) AS v FROM zt UNION ALL
    SELECT 16 AS i, 18 AS j, covar_samp(z16, z18) AS v FROM zt UNION ALL
    SELECT 16 AS i, 19 AS j, covar_samp(z16, z19) AS v FROM zt UNION ALL
    SELECT 17 AS i, 0 AS j, covar_samp(z17, z0) AS v FROM zt UNION ALL
    SELECT 17 AS i, 1 AS j, covar_samp(z17, z1) AS v FROM zt UNION ALL
    SELECT 17 AS i, 2 AS j, covar_samp(z17, z2) AS v FROM zt UNION ALL
    SELECT 17 AS i, 3 AS j, covar_samp(z17, z3) AS v FROM zt UNION ALL
    SELECT 17 AS i, 4 AS j, covar_samp(z17, z4) AS v FROM zt UNION ALL
    SELECT 17 AS i, 5 AS j, covar_samp(z17, z5) AS v FROM zt UNION ALL
    SELECT 17 AS i, 6 AS j, covar_samp(z17, z6) AS v FROM zt UNION ALL
    SELECT 17 AS i, 7 AS j, covar_samp(z17, z7) AS v FROM zt UNION ALL
    SELECT 17 AS i, 8 AS j, covar_samp(z17, z8) AS v FROM zt UNION ALL
    SELECT 17 AS i, 9 AS j, covar_samp(z17, z9) AS v FROM zt UNION ALL
    SELECT 17 AS i, 10 AS j, covar_samp(z17, z10) AS v FROM zt UNION ALL
    SELECT 17 AS i, 11 AS j, covar_samp(z17, z11) AS v FROM zt UNION ALL
    SELECT 17 AS i, 12 AS j, covar_samp(z17, z12) AS v FROM zt UNION ALL
    SELECT 17 AS i, 13 AS j, covar_samp(z17, z13) AS v FROM zt UNION ALL
    SELECT 17 AS i, 14 AS j, covar_samp(z17, z14) AS v FROM zt UNION ALL
    SELECT 17 AS i, 15 AS j, covar_samp(z17, z15) AS v FROM zt UNION ALL
    SELECT 17 AS i, 16 AS j, covar_samp(z17, z16) AS v FROM zt UNION ALL
    SELECT 17 AS i, 17 AS j, covar_samp(z17, z17) AS v FROM zt UNION ALL
    SELECT 17 AS i, 18 AS j, covar_samp(z17, z18) AS v FROM zt UNION ALL
    SELECT 17 AS i, 19 AS j, covar_samp(z17, z19) AS v FROM zt UNION ALL
    SELECT 18 AS i, 0 AS j, covar_samp(z18, z0) AS v FROM zt UNION ALL
    SELECT 18 AS i, 1 AS j, covar_samp(z18, z1) AS v FROM zt UNION ALL
    SELECT 18 AS i, 2 AS j, covar_samp(z18, z2) AS v FROM zt UNION ALL
    SELECT 18 AS i, 3 AS j, covar_samp(z18, z3) AS v FROM zt UNION ALL
    SELECT 18 AS i, 4 AS j, covar_samp(z18, z4) AS v FROM zt UNION ALL
    SELECT 18 AS i, 5 AS j, covar_samp(z18, z5) AS v FROM zt UNION ALL
    SELECT 18 AS i, 6 AS j, covar_samp(z18, z6) AS v FROM zt UNION ALL
    SELECT 18 AS i, 7 AS j, covar_samp(z18, z7) AS v FROM zt UNION ALL
    SELECT 18 AS i, 8 AS j, covar_samp(z18, z8) AS v FROM zt UNION ALL
    SELECT 18 AS i, 9 AS j, covar_samp(z18, z9) AS v FROM zt UNION ALL
    SELECT 18 AS i, 10 AS j, covar_samp(z18, z10) AS v FROM zt UNION ALL
    SELECT 18 AS i, 11 AS j, covar_samp(z18, z11) AS v FROM zt UNION ALL
    SELECT 18 AS i, 12 AS j, covar_samp(z18, z12) AS v FROM zt UNION ALL
    SELECT 18 AS i, 13 AS j, covar_samp(z18, z13) AS v FROM zt UNION ALL
    SELECT 18 AS i, 14 AS j, covar_samp(z18, z14) AS v FROM zt UNION ALL
    SELECT 18 AS i, 15 AS j, covar_samp(z18, z15) AS v FROM zt UNION ALL
    SELECT 18 AS i, 16 AS j, covar_samp(z18, z16) AS v FROM zt UNION ALL
    SELECT 18 AS i, 17 AS j, covar_samp(z18, z17) AS v FROM zt UNION ALL
    SELECT 18 AS i, 18 AS j, covar_samp(z18, z18) AS v FROM zt UNION ALL
    SELECT 18 AS i, 19 AS j, covar_samp(z18, z19) AS v FROM zt UNION ALL
    SELECT 19 AS i, 0 AS j, covar_samp(z19, z0) AS v FROM zt UNION ALL
    SELECT 19 AS i, 1 AS j, covar_samp(z19, z1) AS v FROM zt UNION ALL
    SELECT 19 AS i, 2 AS j, covar_samp(z19, z2) AS v FROM zt UNION ALL
    SELECT 19 AS i, 3 AS j, covar_samp(z19, z3) AS v FROM zt UNION ALL
    SELECT 19 AS i, 4 AS j, covar_samp(z19, z4) AS v FROM zt UNION ALL
    SELECT 19 AS i, 5 AS j, covar_samp(z19, z5) AS v FROM zt UNION ALL
    SELECT 19 AS i, 6 AS j, covar_samp(z19, z6) AS v FROM zt UNION ALL
    SELECT 19 AS i, 7 AS j, covar_samp(z19, z7) AS v FROM zt UNION ALL
    SELECT 19 AS i, 8 AS j, covar_samp(z19, z8) AS v FROM zt UNION ALL
    SELECT 19 AS i, 9 AS j, covar_samp(z19, z9) AS v FROM zt UNION ALL
    SELECT 19 AS i, 10 AS j, covar_samp(z19, z10) AS v FROM zt UNION ALL
    SELECT 19 AS i, 11 AS j, covar_samp(z19, z11) AS v FROM zt UNION ALL
    SELECT 19 AS i, 12 AS j, covar_samp(z19, z12) AS v FROM zt UNION ALL
    SELECT 19 AS i, 13 AS j, covar_samp(z19, z13) AS v FROM zt UNION ALL
    SELECT 19 AS i, 14 AS j, covar_samp(z19, z14) AS v FROM zt UNION ALL
    SELECT 19 AS i, 15 AS j, covar_samp(z19, z15) AS v FROM zt UNION ALL
    SELECT 19 AS i, 16 AS j, covar_samp(z19, z16) AS v FROM zt UNION ALL
    SELECT 19 AS i, 17 AS j, covar_samp(z19, z17) AS v FROM zt UNION ALL
    SELECT 19 AS i, 18 AS j, covar_samp(z19, z18) AS v FROM zt UNION ALL
    SELECT 19 AS i, 19 AS j, covar_samp(z19, z19) AS v FROM zt
),
total AS MATERIALIZED (SELECT sum(v) AS t FROM cov0 WHERE i = j),
p0_0 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM cov0 WHERE i = j) AS v FROM cov0),
q0_1 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_0 a JOIN p0_0 b ON a.j = b.i GROUP BY a.i, b.j),
p0_1 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_1 WHERE i = j) AS v FROM q0_1),
q0_2 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_1 a JOIN p0_1 b ON a.j = b.i GROUP BY a.i, b.j),
p0_2 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_2 WHERE i = j) AS v FROM q0_2),
q0_3 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_2 a JOIN p0_2 b ON a.j = b.i GROUP BY a.i, b.j),
p0_3 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_3 WHERE i = j) AS v FROM q0_3),
q0_4 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_3 a JOIN p0_3 b ON a.j = b.i GROUP BY a.i, b.j),
p0_4 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_4 WHERE i = j) AS v FROM q0_4),
q0_5 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_4 a JOIN p0_4 b ON a.j = b.i GROUP BY a.i, b.j),
p0_5 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_5 WHERE i = j) AS v FROM q0_5),
q0_6 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_5 a JOIN p0_5 b ON a.j = b.i GROUP BY a.i, b.j),
p0_6 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_6 WHERE i = j) AS v FROM q0_6),
q0_7 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_6 a JOIN p0_6 b ON a.j = b.i GROUP BY a.i, b.j),
p0_7 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_7 WHERE i = j) AS v FROM q0_7),
q0_8 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_7 a JOIN p0_7 b ON a.j = b.i GROUP BY a.i, b.j),
p0_8 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_8 WHERE i = j) AS v FROM q0_8),
q0_9 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_8 a JOIN p0_8 b ON a.j = b.i GROUP BY a.i, b.j),
p0_9 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_9 WHERE i = j) AS v FROM q0_9),
q0_10 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_9 a JOIN p0_9 b ON a.j = b.i GROUP BY a.i, b.j),
p0_10 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_10 WHERE i = j) AS v FROM q0_10),
q0_11 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_10 a JOIN p0_10 b ON a.j = b.i GROUP BY a.i, b.j),
p0_11 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_11 WHERE i = j) AS v FROM q0_11),
q0_12 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_11 a JOIN p0_11 b ON a.j = b.i GROUP BY a.i, b.j),
p0_12 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_12 WHERE i = j) AS v FROM q0_12),
q0_13 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_12 a JOIN p0_12 b ON a.j = b.i GROUP BY a.i, b.j),
p0_13 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_13 WHERE i = j) AS v FROM q0_13),
q0_14 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p0_13 a JOIN p0_13 b ON a.j = b.i GROUP BY a.i, b.j),
p0_14 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q0_14 WHERE i = j) AS v FROM q0_14),
lam0 AS MATERIALIZED (SELECT 0 AS component, sum(a.v * b.v) AS eig FROM cov0 a JOIN p0_14 b ON a.i = b.i AND a.j = b.j),
piv0 AS MATERIALIZED (SELECT i AS r FROM p0_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw0 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p0_14 WHERE i = (SELECT r FROM piv0) AND j = (SELECT r FROM piv0))) AS x
    FROM p0_14 WHERE j = (SELECT r FROM piv0)
),
sgn0 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw0 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp0 AS MATERIALIZED (SELECT 0 AS component, position, x * (SELECT s FROM sgn0) AS loading FROM raw0),
cov1 AS MATERIALIZED (
    SELECT a.i, a.j, a.v - (SELECT eig FROM lam0) * b.v AS v FROM cov0 a JOIN p0_14 b ON a.i = b.i AND a.j = b.j
),
p1_0 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM cov1 WHERE i = j) AS v FROM cov1),
q1_1 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_0 a JOIN p1_0 b ON a.j = b.i GROUP BY a.i, b.j),
p1_1 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_1 WHERE i = j) AS v FROM q1_1),
q1_2 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_1 a JOIN p1_1 b ON a.j = b.i GROUP BY a.i, b.j),
p1_2 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_2 WHERE i = j) AS v FROM q1_2),
q1_3 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_2 a JOIN p1_2 b ON a.j = b.i GROUP BY a.i, b.j),
p1_3 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_3 WHERE i = j) AS v FROM q1_3),
q1_4 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_3 a JOIN p1_3 b ON a.j = b.i GROUP BY a.i, b.j),
p1_4 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_4 WHERE i = j) AS v FROM q1_4),
q1_5 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_4 a JOIN p1_4 b ON a.j = b.i GROUP BY a.i, b.j),
p1_5 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_5 WHERE i = j) AS v FROM q1_5),
q1_6 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_5 a JOIN p1_5 b ON a.j = b.i GROUP BY a.i, b.j),
p1_6 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_6 WHERE i = j) AS v FROM q1_6),
q1_7 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_6 a JOIN p1_6 b ON a.j = b.i GROUP BY a.i, b.j),
p1_7 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_7 WHERE i = j) AS v FROM q1_7),
q1_8 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_7 a JOIN p1_7 b ON a.j = b.i GROUP BY a.i, b.j),
p1_8 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_8 WHERE i = j) AS v FROM q1_8),
q1_9 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_8 a JOIN p1_8 b ON a.j = b.i GROUP BY a.i, b.j),
p1_9 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_9 WHERE i = j) AS v FROM q1_9),
q1_10 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_9 a JOIN p1_9 b ON a.j = b.i GROUP BY a.i, b.j),
p1_10 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_10 WHERE i = j) AS v FROM q1_10),
q1_11 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_10 a JOIN p1_10 b ON a.j = b.i GROUP BY a.i, b.j),
p1_11 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_11 WHERE i = j) AS v FROM q1_11),
q1_12 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_11 a JOIN p1_11 b ON a.j = b.i GROUP BY a.i, b.j),
p1_12 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_12 WHERE i = j) AS v FROM q1_12),
q1_13 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_12 a JOIN p1_12 b ON a.j = b.i GROUP BY a.i, b.j),
p1_13 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_13 WHERE i = j) AS v FROM q1_13),
q1_14 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_13 a JOIN p1_13 b ON a.j = b.i GROUP BY a.i, b.j),
p1_14 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q1_14 WHERE i = j) AS v FROM q1_14),
lam1 AS MATERIALIZED (SELECT 1 AS component, sum(a.v * b.v) AS eig FROM cov1 a JOIN p1_14 b ON a.i = b.i AND a.j = b.j),
piv1 AS MATERIALIZED (SELECT i AS r FROM p1_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw1 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p1_14 WHERE i = (SELECT r FROM piv1) AND j = (SELECT r FROM piv1))) AS x
    FROM p1_14 WHERE j = (SELECT r FROM piv1)
),
sgn1 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw1 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp1 AS MATERIALIZED (SELECT 1 AS component, position, x * (SELECT s FROM sgn1) AS loading FROM raw1),
cov2 AS MATERIALIZED (
    SELECT a.i, a.j, a.v - (SELECT eig FROM lam1) * b.v AS v FROM cov1 a JOIN p1_14 b ON a.i = b.i AND a.j = b.j
),
p2_0 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM cov2 WHERE i = j) AS v FROM cov2),
q2_1 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_0 a JOIN p2_0 b ON a.j = b.i GROUP BY a.i, b.j),
p2_1 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_1 WHERE i = j) AS v FROM q2_1),
q2_2 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_1 a JOIN p2_1 b ON a.j = b.i GROUP BY a.i, b.j),
p2_2 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_2 WHERE i = j) AS v FROM q2_2),
q2_3 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_2 a JOIN p2_2 b ON a.j = b.i GROUP BY a.i, b.j),
p2_3 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_3 WHERE i = j) AS v FROM q2_3),
q2_4 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_3 a JOIN p2_3 b ON a.j = b.i GROUP BY a.i, b.j),
p2_4 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_4 WHERE i = j) AS v FROM q2_4),
q2_5 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_4 a JOIN p2_4 b ON a.j = b.i GROUP BY a.i, b.j),
p2_5 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_5 WHERE i = j) AS v FROM q2_5),
q2_6 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_5 a JOIN p2_5 b ON a.j = b.i GROUP BY a.i, b.j),
p2_6 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_6 WHERE i = j) AS v FROM q2_6),
q2_7 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_6 a JOIN p2_6 b ON a.j = b.i GROUP BY a.i, b.j),
p2_7 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_7 WHERE i = j) AS v FROM q2_7),
q2_8 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_7 a JOIN p2_7 b ON a.j = b.i GROUP BY a.i, b.j),
p2_8 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_8 WHERE i = j) AS v FROM q2_8),
q2_9 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_8 a JOIN p2_8 b ON a.j = b.i GROUP BY a.i, b.j),
p2_9 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_9 WHERE i = j) AS v FROM q2_9),
q2_10 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_9 a JOIN p2_9 b ON a.j = b.i GROUP BY a.i, b.j),
p2_10 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_10 WHERE i = j) AS v FROM q2_10),
q2_11 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_10 a JOIN p2_10 b ON a.j = b.i GROUP BY a.i, b.j),
p2_11 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_11 WHERE i = j) AS v FROM q2_11),
q2_12 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_11 a JOIN p2_11 b ON a.j = b.i GROUP BY a.i, b.j),
p2_12 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_12 WHERE i = j) AS v FROM q2_12),
q2_13 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_12 a JOIN p2_12 b ON a.j = b.i GROUP BY a.i, b.j),
p2_13 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_13 WHERE i = j) AS v FROM q2_13),
q2_14 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_13 a JOIN p2_13 b ON a.j = b.i GROUP BY a.i, b.j),
p2_14 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q2_14 WHERE i = j) AS v FROM q2_14),
lam2 AS MATERIALIZED (SELECT 2 AS component, sum(a.v * b.v) AS eig FROM cov2 a JOIN p2_14 b ON a.i = b.i AND a.j = b.j),
piv2 AS MATERIALIZED (SELECT i AS r FROM p2_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw2 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p2_14 WHERE i = (SELECT r FROM piv2) AND j = (SELECT r FROM piv2))) AS x
    FROM p2_14 WHERE j = (SELECT r FROM piv2)
),
sgn2 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw2 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp2 AS MATERIALIZED (SELECT 2 AS component, position, x * (SELECT s FROM sgn2) AS loading FROM raw2),
comp AS (SELECT * FROM comp0 UNION ALL SELECT * FROM comp1 UNION ALL SELECT * FROM comp2),
lam AS (SELECT * FROM lam0 UNION ALL SELECT * FROM lam1 UNION ALL SELECT * FROM lam2)
SELECT CAST(c.component AS INTEGER) AS component, CAST(c.position AS INTEGER) AS position, c.loading, l.eig / (SELECT t FROM total) AS ratio
FROM comp c JOIN lam l USING (component)
