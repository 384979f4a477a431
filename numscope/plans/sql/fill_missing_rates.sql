-- Current reports with unusable values replaced by the district's value of the
-- nearest year (the earlier of two).
WITH current AS (
    SELECT district_id, year, state_code,
        CASE WHEN murder >= 0 AND NOT isnan(murder) THEN murder END AS murder,
        CASE WHEN assault >= 0 THEN assault END AS assault,
        CASE WHEN urban_pop BETWEEN 0 AND 100 THEN urban_pop END AS urban_pop,
        CASE WHEN rape >= 0 AND NOT isnan(rape) THEN rape END AS rape
    FROM district_rates
    QUALIFY row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at DESC, record_id DESC) = 1
),
filled AS (
    SELECT c.district_id, c.year, c.state_code,
        arg_min(o.murder, 2 * abs(o.year - c.year) + (o.year > c.year)::INT) FILTER (o.murder IS NOT NULL) AS murder,
        arg_min(o.assault, 2 * abs(o.year - c.year) + (o.year > c.year)::INT) FILTER (o.assault IS NOT NULL) AS assault,
        arg_min(o.urban_pop, 2 * abs(o.year - c.year) + (o.year > c.year)::INT) FILTER (o.urban_pop IS NOT NULL) AS urban_pop,
        arg_min(o.rape, 2 * abs(o.year - c.year) + (o.year > c.year)::INT) FILTER (o.rape IS NOT NULL) AS rape,
        any_value(struct_pack(m := c.murder, a := c.assault, u := c.urban_pop, r := c.rape)) AS was
    FROM current AS c JOIN current AS o USING (district_id)
    GROUP BY ALL
)
SELECT district_id, year, state_code, murder, assault, urban_pop, rape,
    (was.m IS NULL AND murder IS NOT NULL)::INT + (was.a IS NULL AND assault IS NOT NULL)::INT
        + (was.u IS NULL AND urban_pop IS NOT NULL)::INT + (was.r IS NULL AND rape IS NOT NULL)::INT AS n_filled,
    murder IS NOT NULL AND assault IS NOT NULL AND urban_pop IS NOT NULL AND rape IS NOT NULL AS complete
FROM filled
