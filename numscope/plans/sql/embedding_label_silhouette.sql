-- Silhouette of the given embedding labels, on raw and standardised vectors.
WITH clean AS (
    SELECT vec_id, label, embedding FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
),
dlen AS (SELECT len(embedding) AS d FROM clean GROUP BY len(embedding) ORDER BY count(*) DESC, d DESC LIMIT 1),
rows AS (SELECT vec_id, label, embedding FROM clean WHERE len(embedding) = (SELECT d FROM dlen)),
est AS (SELECT avg(CAST(embedding[1] AS DOUBLE)) AS m0, coalesce(stddev_samp(CAST(embedding[1] AS DOUBLE)), 0) AS s0, avg(CAST(embedding[2] AS DOUBLE)) AS m1, coalesce(stddev_samp(CAST(embedding[2] AS DOUBLE)), 0) AS s1, avg(CAST(embedding[3] AS DOUBLE)) AS m2, coalesce(stddev_samp(CAST(embedding[3] AS DOUBLE)), 0) AS s2, avg(CAST(embedding[4] AS DOUBLE)) AS m3, coalesce(stddev_samp(CAST(embedding[4] AS DOUBLE)), 0) AS s3, avg(CAST(embedding[5] AS DOUBLE)) AS m4, coalesce(stddev_samp(CAST(embedding[5] AS DOUBLE)), 0) AS s4, avg(CAST(embedding[6] AS DOUBLE)) AS m5, coalesce(stddev_samp(CAST(embedding[6] AS DOUBLE)), 0) AS s5, avg(CAST(embedding[7] AS DOUBLE)) AS m6, coalesce(stddev_samp(CAST(embedding[7] AS DOUBLE)), 0) AS s6, avg(CAST(embedding[8] AS DOUBLE)) AS m7, coalesce(stddev_samp(CAST(embedding[8] AS DOUBLE)), 0) AS s7, avg(CAST(embedding[9] AS DOUBLE)) AS m8, coalesce(stddev_samp(CAST(embedding[9] AS DOUBLE)), 0) AS s8, avg(CAST(embedding[10] AS DOUBLE)) AS m9, coalesce(stddev_samp(CAST(embedding[10] AS DOUBLE)), 0) AS s9, avg(CAST(embedding[11] AS DOUBLE)) AS m10, coalesce(stddev_samp(CAST(embedding[11] AS DOUBLE)), 0) AS s10, avg(CAST(embedding[12] AS DOUBLE)) AS m11, coalesce(stddev_samp(CAST(embedding[12] AS DOUBLE)), 0) AS s11, avg(CAST(embedding[13] AS DOUBLE)) AS m12, coalesce(stddev_samp(CAST(embedding[13] AS DOUBLE)), 0) AS s12, avg(CAST(embedding[14] AS DOUBLE)) AS m13, coalesce(stddev_samp(CAST(embedding[14] AS DOUBLE)), 0) AS s13, avg(CAST(embedding[15] AS DOUBLE)) AS m14, coalesce(stddev_samp(CAST(embedding[15] AS DOUBLE)), 0) AS s14, avg(CAST(embedding[16] AS DOUBLE)) AS m15, coalesce(stddev_samp(CAST(embedding[16] AS DOUBLE)), 0) AS s15, avg(CAST(embedding[17] AS DOUBLE)) AS m16, coalesce(stddev_samp(CAST(embedding[17] AS DOUBLE)), 0) AS s16, avg(CAST(embedding[18] AS DOUBLE)) AS m17, coalesce(stddev_samp(CAST(embedding[18] AS DOUBLE)), 0) AS s17, avg(CAST(embedding[19] AS DOUBLE)) AS m18, coalesce(stddev_samp(CAST(embedding[19] AS DOUBLE)), 0) AS s18, avg(CAST(embedding[20] AS DOUBLE)) AS m19, coalesce(stddev_samp(CAST(embedding[20] AS DOUBLE)), 0) AS s19, avg(CAST(embedding[21] AS DOUBLE)) AS m20, coalesce(stddev_samp(CAST(embedding[21] AS DOUBLE)), 0) AS s20, avg(CAST(embedding[22] AS DOUBLE)) AS m21, coalesce(stddev_samp(CAST(embedding[22] AS DOUBLE)), 0) AS s21, avg(CAST(embedding[23] AS DOUBLE)) AS m22, coalesce(stddev_samp(CAST(embedding[23] AS DOUBLE)), 0) AS s22, avg(CAST(embedding[24] AS DOUBLE)) AS m23, coalesce(stddev_samp(CAST(embedding[24] AS DOUBLE)), 0) AS s23, avg(CAST(embedding[25] AS DOUBLE)) AS m24, coalesce(stddev_samp(CAST(embedding[25] AS DOUBLE)), 0) AS s24, avg(CAST(embedding[26] AS DOUBLE)) AS m25, coalesce(stddev_samp(CAST(embedding[26] AS DOUBLE)), 0) AS s25, avg(CAST(embedding[27] AS DOUBLE)) AS m26, coalesce(stddev_samp(CAST(embedding[27] AS DOUBLE)), 0) AS s26, avg(CAST(embedding[28] AS DOUBLE)) AS m27, coalesce(stddev_samp(CAST(embedding[28] AS DOUBLE)), 0) AS s27, avg(CAST(embedding[29] AS DOUBLE)) AS m28, coalesce(stddev_samp(CAST(embedding[29] AS DOUBLE)), 0) AS s28, avg(CAST(embedding[30] AS DOUBLE)) AS m29, coalesce(stddev_samp(CAST(embedding[30] AS DOUBLE)), 0) AS s29, avg(CAST(embedding[31] AS DOUBLE)) AS m30, coalesce(stddev_samp(CAST(embedding[31] AS DOUBLE)), 0) AS s30, avg(CAST(embedding[32] AS DOUBLE)) AS m31, coalesce(stddev_samp(CAST(embedding[32] AS DOUBLE)), 0) AS s31, avg(CAST(embedding[33] AS DOUBLE)) AS m32, coalesce(stddev_samp(CAST(embedding[33] AS DOUBLE)), 0) AS s32, avg(CAST(embedding[34] AS DOUBLE)) AS m33, coalesce(stddev_samp(CAST(embedding[34] AS DOUBLE)), 0) AS s33, avg(CAST(embedding[35] AS DOUBLE)) AS m34, coalesce(stddev_samp(CAST(embedding[35] AS DOUBLE)), 0) AS s34, avg(CAST(embedding[36] AS DOUBLE)) AS m35, coalesce(stddev_samp(CAST(embedding[36] AS DOUBLE)), 0) AS s35, avg(CAST(embedding[37] AS DOUBLE)) AS m36, coalesce(stddev_samp(CAST(embedding[37] AS DOUBLE)), 0) AS s36, avg(CAST(embedding[38] AS DOUBLE)) AS m37, coalesce(stddev_samp(CAST(embedding[38] AS DOUBLE)), 0) AS s37, avg(CAST(embedding[39] AS DOUBLE)) AS m38, coalesce(stddev_samp(CAST(embedding[39] AS DOUBLE)), 0) AS s38, avg(CAST(embedding[40] AS DOUBLE)) AS m39, coalesce(stddev_samp(CAST(embedding[40] AS DOUBLE)), 0) AS s39, avg(CAST(embedding[41] AS DOUBLE)) AS m40, coalesce(stddev_samp(CAST(embedding[41] AS DOUBLE)), 0) AS s40, avg(CAST(embedding[42] AS DOUBLE)) AS m41, coalesce(stddev_samp(CAST(embedding[42] AS DOUBLE)), 0) AS s41, avg(CAST(embedding[43] AS DOUBLE)) AS m42, coalesce(stddev_samp(CAST(embedding[43] AS DOUBLE)), 0) AS s42, avg(CAST(embedding[44] AS DOUBLE)) AS m43, coalesce(stddev_samp(CAST(embedding[44] AS DOUBLE)), 0) AS s43, avg(CAST(embedding[45] AS DOUBLE)) AS m44, coalesce(stddev_samp(CAST(embedding[45] AS DOUBLE)), 0) AS s44, avg(CAST(embedding[46] AS DOUBLE)) AS m45, coalesce(stddev_samp(CAST(embedding[46] AS DOUBLE)), 0) AS s45, avg(CAST(embedding[47] AS DOUBLE)) AS m46, coalesce(stddev_samp(CAST(embedding[47] AS DOUBLE)), 0) AS s46, avg(CAST(embedding[48] AS DOUBLE)) AS m47, coalesce(stddev_samp(CAST(embedding[48] AS DOUBLE)), 0) AS s47, avg(CAST(embedding[49] AS DOUBLE)) AS m48, coalesce(stddev_samp(CAST(embedding[49] AS DOUBLE)), 0) AS s48, avg(CAST(embedding[50] AS DOUBLE)) AS m49, coalesce(stddev_samp(CAST(embedding[50] AS DOUBLE)), 0) AS s49, avg(CAST(embedding[51] AS DOUBLE)) AS m50, coalesce(stddev_samp(CAST(embedding[51] AS DOUBLE)), 0) AS s50, avg(CAST(embedding[52] AS DOUBLE)) AS m51, coalesce(stddev_samp(CAST(embedding[52] AS DOUBLE)), 0) AS s51, avg(CAST(embedding[53] AS DOUBLE)) AS m52, coalesce(stddev_samp(CAST(embedding[53] AS DOUBLE)), 0) AS s52, avg(CAST(embedding[54] AS DOUBLE)) AS m53, coalesce(stddev_samp(CAST(embedding[54] AS DOUBLE)), 0) AS s53, avg(CAST(embedding[55] AS DOUBLE)) AS m54, coalesce(stddev_samp(CAST(embedding[55] AS DOUBLE)), 0) AS s54, avg(CAST(embedding[56] AS DOUBLE)) AS m55, coalesce(stddev_samp(CAST(embedding[56] AS DOUBLE)), 0) AS s55, avg(CAST(embedding[57] AS DOUBLE)) AS m56, coalesce(stddev_samp(CAST(embedding[57] AS DOUBLE)), 0) AS s56, avg(CAST(embedding[58] AS DOUBLE)) AS m57, coalesce(stddev_samp(CAST(embedding[58] AS DOUBLE)), 0) AS s57, avg(CAST(embedding[59] AS DOUBLE)) AS m58, coalesce(stddev_samp(CAST(embedding[59] AS DOUBLE)), 0) AS s58, avg(CAST(embedding[60] AS DOUBLE)) AS m59, coalesce(stddev_samp(CAST(embedding[60] AS DOUBLE)), 0) AS s59, avg(CAST(embedding[61] AS DOUBLE)) AS m60, coalesce(stddev_samp(CAST(embedding[61] AS DOUBLE)), 0) AS s60, avg(CAST(embedding[62] AS DOUBLE)) AS m61, coalesce(stddev_samp(CAST(embedding[62] AS DOUBLE)), 0) AS s61, avg(CAST(embedding[63] AS DOUBLE)) AS m62, coalesce(stddev_samp(CAST(embedding[63] AS DOUBLE)), 0) AS s62, avg(CAST(embedding[64] AS DOUBLE)) AS m63, coalesce(stddev_samp(CAST(embedding[64] AS DOUBLE)), 0) AS s63 FROM rows),
pts AS (
    SELECT 'raw' AS space, CAST(vec_id AS VARCHAR) AS rid, label AS cl, CAST(embedding[1] AS DOUBLE) AS x0, CAST(embedding[2] AS DOUBLE) AS x1, CAST(embedding[3] AS DOUBLE) AS x2, CAST(embedding[4] AS DOUBLE) AS x3, CAST(embedding[5] AS DOUBLE) AS x4, CAST(embedding[6] AS DOUBLE) AS x5, CAST(embedding[7] AS DOUBLE) AS x6, CAST(embedding[8] AS DOUBLE) AS x7, CAST(embedding[9] AS DOUBLE) AS x8, CAST(embedding[10] AS DOUBLE) AS x9, CAST(embedding[11] AS DOUBLE) AS x10, CAST(embedding[12] AS DOUBLE) AS x11, CAST(embedding[13] AS DOUBLE) AS x12, CAST(embedding[14] AS DOUBLE) AS x13, CAST(embedding[15] AS DOUBLE) AS x14, CAST(embedding[16] AS DOUBLE) AS x15, CAST(embedding[17] AS DOUBLE) AS x16, CAST(embedding[18] AS DOUBLE) AS x17, CAST(embedding[19] AS DOUBLE) AS x18, CAST(embedding[20] AS DOUBLE) AS x19, CAST(embedding[21] AS DOUBLE) AS x20, CAST(embedding[22] AS DOUBLE) AS x21, CAST(embedding[23] AS DOUBLE) AS x22, CAST(embedding[24] AS DOUBLE) AS x23, CAST(embedding[25] AS DOUBLE) AS x24, CAST(embedding[26] AS DOUBLE) AS x25, CAST(embedding[27] AS DOUBLE) AS x26, CAST(embedding[28] AS DOUBLE) AS x27, CAST(embedding[29] AS DOUBLE) AS x28, CAST(embedding[30] AS DOUBLE) AS x29, CAST(embedding[31] AS DOUBLE) AS x30, CAST(embedding[32] AS DOUBLE) AS x31, CAST(embedding[33] AS DOUBLE) AS x32, CAST(embedding[34] AS DOUBLE) AS x33, CAST(embedding[35] AS DOUBLE) AS x34, CAST(embedding[36] AS DOUBLE) AS x35, CAST(embedding[37] AS DOUBLE) AS x36, CAST(embedding[38] AS DOUBLE) AS x37, CAST(embedding[39] AS DOUBLE) AS x38, CAST(embedding[40] AS DOUBLE) AS x39, CAST(embedding[41] AS DOUBLE) AS x40, CAST(embedding[42] AS DOUBLE) AS x41, CAST(embedding[43] AS DOUBLE) AS x42, CAST(embedding[44] AS DOUBLE) AS x43, CAST(embedding[45] AS DOUBLE) AS x44, CAST(embedding[46] AS DOUBLE) AS x45, CAST(embedding[47] AS DOUBLE) AS x46, CAST(embedding[48] AS DOUBLE) AS x47, CAST(embedding[49] AS DOUBLE) AS x48, CAST(embedding[50] AS DOUBLE) AS x49, CAST(embedding[51] AS DOUBLE) AS x50, CAST(embedding[52] AS DOUBLE) AS x51, CAST(embedding[53] AS DOUBLE) AS x52, CAST(embedding[54] AS DOUBLE) AS x53, CAST(embedding[55] AS DOUBLE) AS x54, CAST(embedding[56] AS DOUBLE) AS x55, CAST(embedding[57] AS DOUBLE) AS x56, CAST(embedding[58] AS DOUBLE) AS x57, CAST(embedding[59] AS DOUBLE) AS x58, CAST(embedding[60] AS DOUBLE) AS x59, CAST(embedding[61] AS DOUBLE) AS x60, CAST(embedding[62] AS DOUBLE) AS x61, CAST(embedding[63] AS DOUBLE) AS x62, CAST(embedding[64] AS DOUBLE) AS x63 FROM rows
    UNION ALL
    SELECT 'scaled', CAST(vec_id AS VARCHAR), label, CASE WHEN s0 = 0 THEN 0.0 ELSE (CAST(embedding[1] AS DOUBLE) - m0) / s0 END, CASE WHEN s1 = 0 THEN 0.0 ELSE (CAST(embedding[2] AS DOUBLE) - m1) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE (CAST(embedding[3] AS DOUBLE) - m2) / s2 END, CASE WHEN s3 = 0 THEN 0.0 ELSE (CAST(embedding[4] AS DOUBLE) - m3) / s3 END, CASE WHEN s4 = 0 THEN 0.0 ELSE (CAST(embedding[5] AS DOUBLE) - m4) / s4 END, CASE WHEN s5 = 0 THEN 0.0 ELSE (CAST(embedding[6] AS DOUBLE) - m5) / s5 END, CASE WHEN s6 = 0 THEN 0.0 ELSE (CAST(embedding[7] AS DOUBLE) - m6) / s6 END, CASE WHEN s7 = 0 THEN 0.0 ELSE (CAST(embedding[8] AS DOUBLE) - m7) / s7 END, CASE WHEN s8 = 0 THEN 0.0 ELSE (CAST(embedding[9] AS DOUBLE) - m8) / s8 END, CASE WHEN s9 = 0 THEN 0.0 ELSE (CAST(embedding[10] AS DOUBLE) - m9) / s9 END, CASE WHEN s10 = 0 THEN 0.0 ELSE (CAST(embedding[11] AS DOUBLE) - m10) / s10 END, CASE WHEN s11 = 0 THEN 0.0 ELSE (CAST(embedding[12] AS DOUBLE) - m11) / s11 END, CASE WHEN s12 = 0 THEN 0.0 ELSE (CAST(embedding[13] AS DOUBLE) - m12) / s12 END, CASE WHEN s13 = 0 THEN 0.0 ELSE (CAST(embedding[14] AS DOUBLE) - m13) / s13 END, CASE WHEN s14 = 0 THEN 0.0 ELSE (CAST(embedding[15] AS DOUBLE) - m14) / s14 END, CASE WHEN s15 = 0 THEN 0.0 ELSE (CAST(embedding[16] AS DOUBLE) - m15) / s15 END, CASE WHEN s16 = 0 THEN 0.0 ELSE (CAST(embedding[17] AS DOUBLE) - m16) / s16 END, CASE WHEN s17 = 0 THEN 0.0 ELSE (CAST(embedding[18] AS DOUBLE) - m17) / s17 END, CASE WHEN s18 = 0 THEN 0.0 ELSE (CAST(embedding[19] AS DOUBLE) - m18) / s18 END, CASE WHEN s19 = 0 THEN 0.0 ELSE (CAST(embedding[20] AS DOUBLE) - m19) / s19 END, CASE WHEN s20 = 0 THEN 0.0 ELSE (CAST(embedding[21] AS DOUBLE) - m20) / s20 END, CASE WHEN s21 = 0 THEN 0.0 ELSE (CAST(embedding[22] AS DOUBLE) - m21) / s21 END, CASE WHEN s22 = 0 THEN 0.0 ELSE (CAST(embedding[23] AS DOUBLE) - m22) / s22 END, CASE WHEN s23 = 0 THEN 0.0 ELSE (CAST(embedding[24] AS DOUBLE) - m23) / s23 END, CASE WHEN s24 = 0 THEN 0.0 ELSE (CAST(embedding[25] AS DOUBLE) - m24) / s24 END, CASE WHEN s25 = 0 THEN 0.0 ELSE (CAST(embedding[26] AS DOUBLE) - m25) / s25 END, CASE WHEN s26 = 0 THEN 0.0 ELSE (CAST(embedding[27] AS DOUBLE) - m26) / s26 END, CASE WHEN s27 = 0 THEN 0.0 ELSE (CAST(embedding[28] AS DOUBLE) - m27) / s27 END, CASE WHEN s28 = 0 THEN 0.0 ELSE (CAST(embedding[29] AS DOUBLE) - m28) / s28 END, CASE WHEN s29 = 0 THEN 0.0 ELSE (CAST(embedding[30] AS DOUBLE) - m29) / s29 END, CASE WHEN s30 = 0 THEN 0.0 ELSE (CAST(embedding[31] AS DOUBLE) - m30) / s30 END, CASE WHEN s31 = 0 THEN 0.0 ELSE (CAST(embedding[32] AS DOUBLE) - m31) / s31 END, CASE WHEN s32 = 0 THEN 0.0 ELSE (CAST(embedding[33] AS DOUBLE) - m32) / s32 END, CASE WHEN s33 = 0 THEN 0.0 ELSE (CAST(embedding[34] AS DOUBLE) - m33) / s33 END, CASE WHEN s34 = 0 THEN 0.0 ELSE (CAST(embedding[35] AS DOUBLE) - m34) / s34 END, CASE WHEN s35 = 0 THEN 0.0 ELSE (CAST(embedding[36] AS DOUBLE) - m35) / s35 END, CASE WHEN s36 = 0 THEN 0.0 ELSE (CAST(embedding[37] AS DOUBLE) - m36) / s36 END, CASE WHEN s37 = 0 THEN 0.0 ELSE (CAST(embedding[38] AS DOUBLE) - m37) / s37 END, CASE WHEN s38 = 0 THEN 0.0 ELSE (CAST(embedding[39] AS DOUBLE) - m38) / s38 END, CASE WHEN s39 = 0 THEN 0.0 ELSE (CAST(embedding[40] AS DOUBLE) - m39) / s39 END, CASE WHEN s40 = 0 THEN 0.0 ELSE (CAST(embedding[41] AS DOUBLE) - m40) / s40 END, CASE WHEN s41 = 0 THEN 0.0 ELSE (CAST(embedding[42] AS DOUBLE) - m41) / s41 END, CASE WHEN s42 = 0 THEN 0.0 ELSE (CAST(embedding[43] AS DOUBLE) - m42) / s42 END, CASE WHEN s43 = 0 THEN 0.0 ELSE (CAST(embedding[44] AS DOUBLE) - m43) / s43 END, CASE WHEN s44 = 0 THEN 0.0 ELSE (CAST(embedding[45] AS DOUBLE) - m44) / s44 END, CASE WHEN s45 = 0 THEN 0.0 ELSE (CAST(embedding[46] AS DOUBLE) - m45) / s45 END, CASE WHEN s46 = 0 THEN 0.0 ELSE (CAST(embedding[47] AS DOUBLE) - m46) / s46 END, CASE WHEN s47 = 0 THEN 0.0 ELSE (CAST(embedding[48] AS DOUBLE) - m47) / s47 END, CASE WHEN s48 = 0 THEN 0.0 ELSE (CAST(embedding[49] AS DOUBLE) - m48) / s48 END, CASE WHEN s49 = 0 THEN 0.0 ELSE (CAST(embedding[50] AS DOUBLE) - m49) / s49 END, CASE WHEN s50 = 0 THEN 0.0 ELSE (CAST(embedding[51] AS DOUBLE) - m50) / s50 END, CASE WHEN s51 = 0 THEN 0.0 ELSE (CAST(embedding[52] AS DOUBLE) - m51) / s51 END, CASE WHEN s52 = 0 THEN 0.0 ELSE (CAST(embedding[53] AS DOUBLE) - m52) / s52 END, CASE WHEN s53 = 0 THEN 0.0 ELSE (CAST(embedding[54] AS DOUBLE) - m53) / s53 END, CASE WHEN s54 = 0 THEN 0.0 ELSE (CAST(embedding[55] AS DOUBLE) - m54) / s54 END, CASE WHEN s55 = 0 THEN 0.0 ELSE (CAST(embedding[56] AS DOUBLE) - m55) / s55 END, CASE WHEN s56 = 0 THEN 0.0 ELSE (CAST(embedding[57] AS DOUBLE) - m56) / s56 END, CASE WHEN s57 = 0 THEN 0.0 ELSE (CAST(embedding[58] AS DOUBLE) - m57) / s57 END, CASE WHEN s58 = 0 THEN 0.0 ELSE (CAST(embedding[59] AS DOUBLE) - m58) / s58 END, CASE WHEN s59 = 0 THEN 0.0 ELSE (CAST(embedding[60] AS DOUBLE) - m59) / s59 END, CASE WHEN s60 = 0 THEN 0.0 ELSE (CAST(embedding[61] AS DOUBLE) - m60) / s60 END, CASE WHEN s61 = 0 THEN 0.0 ELSE (CAST(embedding[62] AS DOUBLE) - m61) / s61 END, CASE WHEN s62 = 0 THEN 0.0 ELSE (CAST(embedding[63] AS DOUBLE) - m62) / s62 END, CASE WHEN s63 = 0 THEN 0.0 ELSE (CAST(embedding[64] AS DOUBLE) - m63) / s63 END FROM rows, est
),
cs AS MATERIALIZED (
    SELECT space, cl, count(*) AS n, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4, avg(x5) AS m5, avg(x6) AS m6, avg(x7) AS m7, avg(x8) AS m8, avg(x9) AS m9, avg(x10) AS m10, avg(x11) AS m11, avg(x12) AS m12, avg(x13) AS m13, avg(x14) AS m14, avg(x15) AS m15, avg(x16) AS m16, avg(x17) AS m17, avg(x18) AS m18, avg(x19) AS m19, avg(x20) AS m20, avg(x21) AS m21, avg(x22) AS m22, avg(x23) AS m23, avg(x24) AS m24, avg(x25) AS m25, avg(x26) AS m26, avg(x27) AS m27, avg(x28) AS m28, avg(x29) AS m29, avg(x30) AS m30, avg(x31) AS m31, avg(x32) AS m32, avg(x33) AS m33, avg(x34) AS m34, avg(x35) AS m35, avg(x36) AS m36, avg(x37) AS m37, avg(x38) AS m38, avg(x39) AS m39, avg(x40) AS m40, avg(x41) AS m41, avg(x42) AS m42, avg(x43) AS m43, avg(x44) AS m44, avg(x45) AS m45, avg(x46) AS m46, avg(x47) AS m47, avg(x48) AS m48, avg(x49) AS m49, avg(x50) AS m50, avg(x51) AS m51, avg(x52) AS m52, avg(x53) AS m53, avg(x54) AS m54, avg(x55) AS m55, avg(x56) AS m56, avg(x57) AS m57, avg(x58) AS m58, avg(x59) AS m59, avg(x60) AS m60, avg(x61) AS m61, avg(x62) AS m62, avg(x63) AS m63, var_pop(x0) + var_pop(x1) + var_pop(x2) + var_pop(x3) + var_pop(x4) + var_pop(x5) + var_pop(x6) + var_pop(x7) + var_pop(x8) + var_pop(x9) + var_pop(x10) + var_pop(x11) + var_pop(x12) + var_pop(x13) + var_pop(x14) + var_pop(x15) + var_pop(x16) + var_pop(x17) + var_pop(x18) + var_pop(x19) + var_pop(x20) + var_pop(x21) + var_pop(x22) + var_pop(x23) + var_pop(x24) + var_pop(x25) + var_pop(x26) + var_pop(x27) + var_pop(x28) + var_pop(x29) + var_pop(x30) + var_pop(x31) + var_pop(x32) + var_pop(x33) + var_pop(x34) + var_pop(x35) + var_pop(x36) + var_pop(x37) + var_pop(x38) + var_pop(x39) + var_pop(x40) + var_pop(x41) + var_pop(x42) + var_pop(x43) + var_pop(x44) + var_pop(x45) + var_pop(x46) + var_pop(x47) + var_pop(x48) + var_pop(x49) + var_pop(x50) + var_pop(x51) + var_pop(x52) + var_pop(x53) + var_pop(x54) + var_pop(x55) + var_pop(x56) + var_pop(x57) + var_pop(x58) + var_pop(x59) + var_pop(x60) + var_pop(x61) + var_pop(x62) + var_pop(x63) AS v
    FROM pts GROUP BY space, cl
),
d AS (
    SELECT p.space, p.rid, p.cl AS own, q.cl, q.n, (p.x0 - q.m0) * (p.x0 - q.m0) + (p.x1 - q.m1) * (p.x1 - q.m1) + (p.x2 - q.m2) * (p.x2 - q.m2) + (p.x3 - q.m3) * (p.x3 - q.m3) + (p.x4 - q.m4) * (p.x4 - q.m4) + (p.x5 - q.m5) * (p.x5 - q.m5) + (p.x6 - q.m6) * (p.x6 - q.m6) + (p.x7 - q.m7) * (p.x7 - q.m7) + (p.x8 - q.m8) * (p.x8 - q.m8) + (p.x9 - q.m9) * (p.x9 - q.m9) + (p.x10 - q.m10) * (p.x10 - q.m10) + (p.x11 - q.m11) * (p.x11 - q.m11) + (p.x12 - q.m12) * (p.x12 - q.m12) + (p.x13 - q.m13) * (p.x13 - q.m13) + (p.x14 - q.m14) * (p.x14 - q.m14) + (p.x15 - q.m15) * (p.x15 - q.m15) + (p.x16 - q.m16) * (p.x16 - q.m16) + (p.x17 - q.m17) * (p.x17 - q.m17) + (p.x18 - q.m18) * (p.x18 - q.m18) + (p.x19 - q.m19) * (p.x19 - q.m19) + (p.x20 - q.m20) * (p.x20 - q.m20) + (p.x21 - q.m21) * (p.x21 - q.m21) + (p.x22 - q.m22) * (p.x22 - q.m22) + (p.x23 - q.m23) * (p.x23 - q.m23) + (p.x24 - q.m24) * (p.x24 - q.m24) + (p.x25 - q.m25) * (p.x25 - q.m25) + (p.x26 - q.m26) * (p.x26 - q.m26) + (p.x27 - q.m27) * (p.x27 - q.m27) + (p.x28 - q.m28) * (p.x28 - q.m28) + (p.x29 - q.m29) * (p.x29 - q.m29) + (p.x30 - q.m30) * (p.x30 - q.m30) + (p.x31 - q.m31) * (p.x31 - q.m31) + (p.x32 - q.m32) * (p.x32 - q.m32) + (p.x33 - q.m33) * (p.x33 - q.m33) + (p.x34 - q.m34) * (p.x34 - q.m34) + (p.x35 - q.m35) * (p.x35 - q.m35) + (p.x36 - q.m36) * (p.x36 - q.m36) + (p.x37 - q.m37) * (p.x37 - q.m37) + (p.x38 - q.m38) * (p.x38 - q.m38) + (p.x39 - q.m39) * (p.x39 - q.m39) + (p.x40 - q.m40) * (p.x40 - q.m40) + (p.x41 - q.m41) * (p.x41 - q.m41) + (p.x42 - q.m42) * (p.x42 - q.m42) + (p.x43 - q.m43) * (p.x43 - q.m43) + (p.x44 - q.m44) * (p.x44 - q.m44) + (p.x45 - q.m45) * (p.x45 - q.m45) + (p.x46 - q.m46) * (p.x46 - q.m46) + (p.x47 - q.m47) * (p.x47 - q.m47) + (p.x48 - q.m48) * (p.x48 - q.m48) + (p.x49 - q.m49) * (p.x49 - q.m49) + (p.x50 - q.m50) * (p.x50 - q.m50) + (p.x51 - q.m51) * (p.x51 - q.m51) + (p.x52 - q.m52) * (p.x52 - q.m52) + (p.x53 - q.m53) * (p.x53 - q.m53) + (p.x54 - q.m54) * (p.x54 - q.m54) + (p.x55 - q.m55) * (p.x55 - q.m55) + (p.x56 - q.m56) * (p.x56 - q.m56) + (p.x57 - q.m57) * (p.x57 - q.m57) + (p.x58 - q.m58) * (p.x58 - q.m58) + (p.x59 - q.m59) * (p.x59 - q.m59) + (p.x60 - q.m60) * (p.x60 - q.m60) + (p.x61 - q.m61) * (p.x61 - q.m61) + (p.x62 - q.m62) * (p.x62 - q.m62) + (p.x63 - q.m63) * (p.x63 - q.m63) + q.v AS dist
    FROM pts p JOIN cs q ON p.space = q.space
),
ab AS (
    SELECT space, rid, own,
           max(CASE WHEN cl = own THEN (CASE WHEN n > 1 THEN dist * n / (n - 1) ELSE 0 END) END) AS a,
           min(CASE WHEN cl <> own THEN dist END) AS b,
           max(CASE WHEN cl = own THEN n END) AS n_own
    FROM d GROUP BY space, rid, own
),
s AS (
    SELECT *, CASE WHEN n_own <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
    FROM ab
)
SELECT space, CAST((SELECT count(*) FROM cs WHERE cs.space = s.space) AS INTEGER) AS n_clusters, avg(s) AS silhouette
FROM s GROUP BY space
