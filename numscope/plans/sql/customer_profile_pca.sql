-- Explained variance and loadings of standardised customer spending profiles.
WITH prof AS (
    SELECT o_custkey AS id, CAST(count(*) AS DOUBLE) AS x0, sum(o_totalprice) AS x1, avg(o_totalprice) AS x2, max(o_totalprice) AS x3
    FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY o_custkey
),
pst AS (SELECT avg(x0) AS m0, coalesce(stddev_samp(x0), 0) AS s0, avg(x1) AS m1, coalesce(stddev_samp(x1), 0) AS s1, avg(x2) AS m2, coalesce(stddev_samp(x2), 0) AS s2, avg(x3) AS m3, coalesce(stddev_samp(x3), 0) AS s3 FROM prof),
zt AS (SELECT id, CASE WHEN s0 = 0 THEN 0.0 ELSE (x0 - m0) / s0 END AS z0, CASE WHEN s1 = 0 THEN 0.0 ELSE (x1 - m1) / s1 END AS z1, CASE WHEN s2 = 0 THEN 0.0 ELSE (x2 - m2) / s2 END AS z2, CASE WHEN s3 = 0 THEN 0.0 ELSE (x3 - m3) / s3 END AS z3 FROM prof, pst),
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
comp AS (SELECT * FROM comp0 UNION ALL SELECT * FROM comp1),
lam AS (SELECT * FROM lam0 UNION ALL SELECT * FROM lam1)
SELECT CAST(component AS INTEGER) AS component, eig / (SELECT t FROM total) AS ratio, (SELECT loading FROM comp c WHERE c.component = lam.component AND c.position = 0) AS loading_n_orders, (SELECT loading FROM comp c WHERE c.component = lam.component AND c.position = 1) AS loading_total_spend, (SELECT loading FROM comp c WHERE c.component = lam.component AND c.position = 2) AS loading_avg_price, (SELECT loading FROM comp c WHERE c.component = lam.component AND c.position = 3) AS loading_max_price
FROM lam
