-- Two leading components of each province's standardised current valid rates.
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
big AS (SELECT state_code FROM c GROUP BY state_code HAVING count(*) >= 2),
ps AS (
    SELECT state_code, avg(murder) AS m0, coalesce(stddev_samp(murder), 0) AS s0, avg(assault) AS m1, coalesce(stddev_samp(assault), 0) AS s1, avg(urban_pop) AS m2, coalesce(stddev_samp(urban_pop), 0) AS s2, avg(rape) AS m3, coalesce(stddev_samp(rape), 0) AS s3
    FROM c GROUP BY state_code
),
zt AS (
    SELECT c.state_code AS g, CASE WHEN s0 = 0 THEN 0.0 ELSE (murder - m0) / s0 END AS z0, CASE WHEN s1 = 0 THEN 0.0 ELSE (assault - m1) / s1 END AS z1, CASE WHEN s2 = 0 THEN 0.0 ELSE (urban_pop - m2) / s2 END AS z2, CASE WHEN s3 = 0 THEN 0.0 ELSE (rape - m3) / s3 END AS z3
    FROM c JOIN ps USING (state_code) WHERE c.state_code IN (SELECT state_code FROM big)
),
cov0 AS MATERIALIZED (
    SELECT g, 0 AS i, 0 AS j, covar_samp(z0, z0) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 0 AS i, 1 AS j, covar_samp(z0, z1) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 0 AS i, 2 AS j, covar_samp(z0, z2) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 0 AS i, 3 AS j, covar_samp(z0, z3) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 1 AS i, 0 AS j, covar_samp(z1, z0) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 1 AS i, 1 AS j, covar_samp(z1, z1) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 1 AS i, 2 AS j, covar_samp(z1, z2) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 1 AS i, 3 AS j, covar_samp(z1, z3) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 2 AS i, 0 AS j, covar_samp(z2, z0) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 2 AS i, 1 AS j, covar_samp(z2, z1) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 2 AS i, 2 AS j, covar_samp(z2, z2) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 2 AS i, 3 AS j, covar_samp(z2, z3) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 3 AS i, 0 AS j, covar_samp(z3, z0) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 3 AS i, 1 AS j, covar_samp(z3, z1) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 3 AS i, 2 AS j, covar_samp(z3, z2) AS v FROM zt GROUP BY g UNION ALL
    SELECT g, 3 AS i, 3 AS j, covar_samp(z3, z3) AS v FROM zt GROUP BY g
),
total AS MATERIALIZED (SELECT g, sum(v) AS t FROM cov0 WHERE i = j GROUP BY g),
tr0 AS MATERIALIZED (SELECT g, sum(v) AS t FROM cov0 WHERE i = j GROUP BY g),
p0_0 AS MATERIALIZED (SELECT m.g, i, j, v / t.t AS v FROM cov0 m JOIN tr0 t USING (g)),
q0_1 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_0 a JOIN p0_0 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_1 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_1 WHERE i = j GROUP BY g),
p0_1 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_1 q JOIN t0_1 t USING (g)),
q0_2 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_1 a JOIN p0_1 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_2 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_2 WHERE i = j GROUP BY g),
p0_2 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_2 q JOIN t0_2 t USING (g)),
q0_3 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_2 a JOIN p0_2 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_3 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_3 WHERE i = j GROUP BY g),
p0_3 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_3 q JOIN t0_3 t USING (g)),
q0_4 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_3 a JOIN p0_3 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_4 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_4 WHERE i = j GROUP BY g),
p0_4 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_4 q JOIN t0_4 t USING (g)),
q0_5 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_4 a JOIN p0_4 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_5 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_5 WHERE i = j GROUP BY g),
p0_5 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_5 q JOIN t0_5 t USING (g)),
q0_6 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_5 a JOIN p0_5 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_6 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_6 WHERE i = j GROUP BY g),
p0_6 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_6 q JOIN t0_6 t USING (g)),
q0_7 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_6 a JOIN p0_6 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_7 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_7 WHERE i = j GROUP BY g),
p0_7 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_7 q JOIN t0_7 t USING (g)),
q0_8 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_7 a JOIN p0_7 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_8 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_8 WHERE i = j GROUP BY g),
p0_8 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_8 q JOIN t0_8 t USING (g)),
q0_9 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_8 a JOIN p0_8 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_9 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_9 WHERE i = j GROUP BY g),
p0_9 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_9 q JOIN t0_9 t USING (g)),
q0_10 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_9 a JOIN p0_9 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_10 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_10 WHERE i = j GROUP BY g),
p0_10 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_10 q JOIN t0_10 t USING (g)),
q0_11 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_10 a JOIN p0_10 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_11 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_11 WHERE i = j GROUP BY g),
p0_11 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_11 q JOIN t0_11 t USING (g)),
q0_12 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p0_11 a JOIN p0_11 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t0_12 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q0_12 WHERE i = j GROUP BY g),
p0_12 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q0_12 q JOIN t0_12 t USING (g)),
lam0 AS MATERIALIZED (SELECT a.g, 0 AS component, sum(a.v * b.v) AS eig FROM cov0 a JOIN p0_12 b ON a.g = b.g AND a.i = b.i AND a.j = b.j GROUP BY a.g),
piv0 AS MATERIALIZED (
    SELECT g, i AS r, v AS pv FROM (SELECT *, row_number() OVER (PARTITION BY g ORDER BY v DESC, i) AS rn FROM p0_12 WHERE i = j) AS ranked WHERE rn = 1
),
raw0 AS MATERIALIZED (SELECT p.g, p.i AS position, p.v / sqrt(q.pv) AS x FROM p0_12 p JOIN piv0 q ON p.g = q.g AND p.j = q.r),
sgn0 AS MATERIALIZED (
    SELECT g, CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM (
        SELECT *, row_number() OVER (PARTITION BY g ORDER BY round(abs(x), 12) DESC, position) AS rn FROM raw0
    ) AS ranked WHERE rn = 1
),
comp0 AS MATERIALIZED (SELECT r.g, 0 AS component, position, x * s.s AS loading FROM raw0 r JOIN sgn0 s USING (g)),
cov1 AS MATERIALIZED (SELECT a.g, a.i, a.j, a.v - l.eig * b.v AS v FROM cov0 a JOIN p0_12 b ON a.g = b.g AND a.i = b.i AND a.j = b.j JOIN lam0 l ON l.g = a.g),
tr1 AS MATERIALIZED (SELECT g, sum(v) AS t FROM cov1 WHERE i = j GROUP BY g),
p1_0 AS MATERIALIZED (SELECT m.g, i, j, v / t.t AS v FROM cov1 m JOIN tr1 t USING (g)),
q1_1 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_0 a JOIN p1_0 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_1 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_1 WHERE i = j GROUP BY g),
p1_1 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_1 q JOIN t1_1 t USING (g)),
q1_2 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_1 a JOIN p1_1 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_2 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_2 WHERE i = j GROUP BY g),
p1_2 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_2 q JOIN t1_2 t USING (g)),
q1_3 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_2 a JOIN p1_2 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_3 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_3 WHERE i = j GROUP BY g),
p1_3 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_3 q JOIN t1_3 t USING (g)),
q1_4 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_3 a JOIN p1_3 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_4 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_4 WHERE i = j GROUP BY g),
p1_4 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_4 q JOIN t1_4 t USING (g)),
q1_5 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_4 a JOIN p1_4 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_5 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_5 WHERE i = j GROUP BY g),
p1_5 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_5 q JOIN t1_5 t USING (g)),
q1_6 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_5 a JOIN p1_5 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_6 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_6 WHERE i = j GROUP BY g),
p1_6 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_6 q JOIN t1_6 t USING (g)),
q1_7 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_6 a JOIN p1_6 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_7 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_7 WHERE i = j GROUP BY g),
p1_7 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_7 q JOIN t1_7 t USING (g)),
q1_8 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_7 a JOIN p1_7 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_8 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_8 WHERE i = j GROUP BY g),
p1_8 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_8 q JOIN t1_8 t USING (g)),
q1_9 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_8 a JOIN p1_8 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_9 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_9 WHERE i = j GROUP BY g),
p1_9 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_9 q JOIN t1_9 t USING (g)),
q1_10 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_9 a JOIN p1_9 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_10 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_10 WHERE i = j GROUP BY g),
p1_10 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_10 q JOIN t1_10 t USING (g)),
q1_11 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_10 a JOIN p1_10 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_11 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_11 WHERE i = j GROUP BY g),
p1_11 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_11 q JOIN t1_11 t USING (g)),
q1_12 AS MATERIALIZED (SELECT a.g, a.i, b.j, sum(a.v * b.v) AS v FROM p1_11 a JOIN p1_11 b ON a.g = b.g AND a.j = b.i GROUP BY a.g, a.i, b.j),
t1_12 AS MATERIALIZED (SELECT g, sum(v) AS t FROM q1_12 WHERE i = j GROUP BY g),
p1_12 AS MATERIALIZED (SELECT q.g, i, j, v / t.t AS v FROM q1_12 q JOIN t1_12 t USING (g)),
lam1 AS MATERIALIZED (SELECT a.g, 1 AS component, sum(a.v * b.v) AS eig FROM cov1 a JOIN p1_12 b ON a.g = b.g AND a.i = b.i AND a.j = b.j GROUP BY a.g),
piv1 AS MATERIALIZED (
    SELECT g, i AS r, v AS pv FROM (SELECT *, row_number() OVER (PARTITION BY g ORDER BY v DESC, i) AS rn FROM p1_12 WHERE i = j) AS ranked WHERE rn = 1
),
raw1 AS MATERIALIZED (SELECT p.g, p.i AS position, p.v / sqrt(q.pv) AS x FROM p1_12 p JOIN piv1 q ON p.g = q.g AND p.j = q.r),
sgn1 AS MATERIALIZED (
    SELECT g, CASE WHEN x < 0 THEN -1.0 ELSE 1.0 END AS s FROM (
        SELECT *, row_number() OVER (PARTITION BY g ORDER BY round(abs(x), 12) DESC, position) AS rn FROM raw1
    ) AS ranked WHERE rn = 1
),
comp1 AS MATERIALIZED (SELECT r.g, 1 AS component, position, x * s.s AS loading FROM raw1 r JOIN sgn1 s USING (g)),
comp AS (SELECT * FROM comp0 UNION ALL SELECT * FROM comp1),
lam AS (SELECT * FROM lam0 UNION ALL SELECT * FROM lam1)
SELECT l.g AS state_code, CAST(l.component AS INTEGER) AS component, l.eig / t.t AS ratio, max(CASE WHEN c.position = 0 THEN c.loading END) AS loading_murder, max(CASE WHEN c.position = 1 THEN c.loading END) AS loading_assault, max(CASE WHEN c.position = 2 THEN c.loading END) AS loading_urban_pop, max(CASE WHEN c.position = 3 THEN c.loading END) AS loading_rape
FROM lam l JOIN total t USING (g) JOIN comp c ON c.g = l.g AND c.component = l.component
GROUP BY l.g, l.component, l.eig, t.t
