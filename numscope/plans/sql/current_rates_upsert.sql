-- Latest report per district and year, valid or not.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at DESC, record_id DESC) AS rn
    FROM district_rates
)
SELECT record_id, state_code, district_id, district_name, year, murder, assault, urban_pop, rape, reported_at, source FROM ranked WHERE rn = 1
