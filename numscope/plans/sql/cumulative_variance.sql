-- Each component's share and the running total.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at DESC, record_id DESC) AS rn
    FROM district_rates
),
c AS (
    SELECT * EXCLUDE (rn) FROM ranked
    WHERE rn = 1
      AND murder IS NOT NULL AND assault IS NOT NULL AND urban_pop IS NOT NULL AND rape IS NOT NULL
      AND NOT isnan(murder) AND NOT isnan(rape)
      AND murder >= 0 AND assault >= 0 AND urban_pop >= 0 AND rape >= 0 AND urban_pop <= 100
),
st AS (
    SELECT avg(murder) AS m0, coalesce(stddev_samp(murder), 0) AS s0,
           avg(assault) AS m1, coalesce(stddev_samp(assault), 0) AS s1,
           avg(urban_pop) AS m2, coalesce(stddev_samp(urban_pop), 0) AS s2,
           avg(rape) AS m3, coalesce(stddev_samp(rape), 0) AS s3
    FROM c
),
zt AS (
    SELECT district_id, year, CASE WHEN s0 = 0 THEN 0.0 ELSE (murder - m0) / s0 END AS z0, CASE WHEN s1 = 0 THEN 0.0 ELSE (assault - m1) / s1 END AS z1, CASE WHEN s2 = 0 THEN 0.0 ELSE (urban_pop - m2) / s2 END AS z2, CASE WHEN s3 = 0 THEN 0.0 ELSE (rape - m3) / s3 END AS z3
    FROM c, st
),
cov0 AS MATERIALIZED (
    SELECT 0 AS i, 0 AS j, covar_samp(z0, z0) AS v FROM zt UNION ALL
    SELECT 0 AS i, 1 AS j, covar_samp(z0, z1) AS v FROM zt UNION ALL
    SELECT 0 AS i, 2 AS j, covar_samp(z0, z2) AS v FROM zt UNION ALL
    SELECT 0 AS i, 3 AS j, covar_samp(z0, z3) AS v FROM zt UNION ALL
    SELECT 1 AS i, 0 AS j, covar_samp(z1, z0) AS v FROM zt UNION ALL
    SELECT 1 AS i, 1 AS j, covar_samp(z1, z1) AS v FROM zt UNION ALL
    SELECT 1 AS i, 2 AS j, covar_samp(z1, z2) AS v FROM zt UNION ALL
    SELECT 1 AS i, 3 AS j, covar_samp(z1, z3) AS v FROM zt UNION ALL
    SELECT 2 AS i, 0 AS j, covar_samp(z2, z0) AS v FROM zt UNION ALL
    SELECT 2 AS i, 1 AS j, covar_samp(z2, z1) AS v FROM zt UNION ALL
    SELECT 2 AS i, 2 AS j, covar_samp(z2, z2) AS v FROM zt UNION ALL
    SELECT 2 AS i, 3 AS j, covar_samp(z2, z3) AS v FROM zt UNION ALL
    SELECT 3 AS i, 0 AS j, covar_samp(z3, z0) AS v FROM zt UNION ALL
    SELECT 3 AS i, 1 AS j, covar_samp(z3, z1) AS v FROM zt UNION ALL
    SELECT 3 AS i, 2 AS j, covar_samp(z3, z2) AS v FROM zt UNION ALL
    SELECT 3 AS i, 3 AS j, covar_samp(z3, z3) AS v FROM zt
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
lam0 AS MATERIALIZED (SELECT 0 AS component, sum(a.v * b.v) AS eig FROM cov0 a JOIN p0_10 b ON a.i = b.i AND a.j = b.j),
piv0 AS MATERIALIZED (SELECT i AS r FROM p0_10 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw0 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p0_10 WHERE i = (SELECT r FROM piv0) AND j = (SELECT r FROM piv0))) AS x
    FROM p0_10 WHERE j = (SELECT r FROM piv0)
),
sgn0 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw0 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp0 AS MATERIALIZED (SELECT 0 AS component, position, x * (SELECT s FROM sgn0) AS loading FROM raw0),
cov1 AS MATERIALIZED (
    SELECT a.i, a.j, a.v - (SELECT eig FROM lam0) * b.v AS v FROM cov0 a JOIN p0_10 b ON a.i = b.i AND a.j = b.j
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
lam1 AS MATERIALIZED (SELECT 1 AS component, sum(a.v * b.v) AS eig FROM cov1 a JOIN p1_10 b ON a.i = b.i AND a.j = b.j),
piv1 AS MATERIALIZED (SELECT i AS r FROM p1_10 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw1 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p1_10 WHERE i = (SELECT r FROM piv1) AND j = (SELECT r FROM piv1))) AS x
    FROM p1_10 WHERE j = (SELECT r FROM piv1)
),
sgn1 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw1 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp1 AS MATERIALIZED (SELECT 1 AS component, position, x * (SELECT s FROM sgn1) AS loading FROM raw1),
cov2 AS MATERIALIZED (
    SELECT a.i, a.j, a.v - (SELECT eig FROM lam1) * b.v AS v FROM cov1 a JOIN p1_10 b ON a.i = b.i AND a.j = b.j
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
lam2 AS MATERIALIZED (SELECT 2 AS component, sum(a.v * b.v) AS eig FROM cov2 a JOIN p2_10 b ON a.i = b.i AND a.j = b.j),
piv2 AS MATERIALIZED (SELECT i AS r FROM p2_10 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw2 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p2_10 WHERE i = (SELECT r FROM piv2) AND j = (SELECT r FROM piv2))) AS x
    FROM p2_10 WHERE j = (SELECT r FROM piv2)
),
sgn2 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw2 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp2 AS MATERIALIZED (SELECT 2 AS component, position, x * (SELECT s FROM sgn2) AS loading FROM raw2),
cov3 AS MATERIALIZED (
    SELECT a.i, a.j, a.v - (SELECT eig FROM lam2) * b.v AS v FROM cov2 a JOIN p2_10 b ON a.i = b.i AND a.j = b.j
),
p3_0 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM cov3 WHERE i = j) AS v FROM cov3),
q3_1 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_0 a JOIN p3_0 b ON a.j = b.i GROUP BY a.i, b.j),
p3_1 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_1 WHERE i = j) AS v FROM q3_1),
q3_2 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_1 a JOIN p3_1 b ON a.j = b.i GROUP BY a.i, b.j),
p3_2 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_2 WHERE i = j) AS v FROM q3_2),
q3_3 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_2 a JOIN p3_2 b ON a.j = b.i GROUP BY a.i, b.j),
p3_3 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_3 WHERE i = j) AS v FROM q3_3),
q3_4 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_3 a JOIN p3_3 b ON a.j = b.i GROUP BY a.i, b.j),
p3_4 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_4 WHERE i = j) AS v FROM q3_4),
q3_5 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_4 a JOIN p3_4 b ON a.j = b.i GROUP BY a.i, b.j),
p3_5 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_5 WHERE i = j) AS v FROM q3_5),
q3_6 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_5 a JOIN p3_5 b ON a.j = b.i GROUP BY a.i, b.j),
p3_6 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_6 WHERE i = j) AS v FROM q3_6),
q3_7 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_6 a JOIN p3_6 b ON a.j = b.i GROUP BY a.i, b.j),
p3_7 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_7 WHERE i = j) AS v FROM q3_7),
q3_8 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_7 a JOIN p3_7 b ON a.j = b.i GROUP BY a.i, b.j),
p3_8 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_8 WHERE i = j) AS v FROM q3_8),
q3_9 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_8 a JOIN p3_8 b ON a.j = b.i GROUP BY a.i, b.j),
p3_9 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_9 WHERE i = j) AS v FROM q3_9),
q3_10 AS MATERIALIZED (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_9 a JOIN p3_9 b ON a.j = b.i GROUP BY a.i, b.j),
p3_10 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM q3_10 WHERE i = j) AS v FROM q3_10),
lam3 AS MATERIALIZED (SELECT 3 AS component, sum(a.v * b.v) AS eig FROM cov3 a JOIN p3_10 b ON a.i = b.i AND a.j = b.j),
piv3 AS MATERIALIZED (SELECT i AS r FROM p3_10 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw3 AS MATERIALIZED (
    SELECT i AS position, v / sqrt((SELECT v FROM p3_10 WHERE i = (SELECT r FROM piv3) AND j = (SELECT r FROM piv3))) AS x
    FROM p3_10 WHERE j = (SELECT r FROM piv3)
),
sgn3 AS MATERIALIZED (SELECT CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM raw3 ORDER BY round(abs(x), 12) DESC, position LIMIT 1),
comp3 AS MATERIALIZED (SELECT 3 AS component, position, x * (SELECT s FROM sgn3) AS loading FROM raw3),
comp AS (SELECT * FROM comp0 UNION ALL SELECT * FROM comp1 UNION ALL SELECT * FROM comp2 UNION ALL SELECT * FROM comp3),
lam AS (SELECT * FROM lam0 UNION ALL SELECT * FROM lam1 UNION ALL SELECT * FROM lam2 UNION ALL SELECT * FROM lam3)
SELECT CAST(component AS INTEGER) AS component, eig / (SELECT t FROM total) AS ratio,
       sum(eig / (SELECT t FROM total)) OVER (ORDER BY component) AS cumulative
FROM lam
