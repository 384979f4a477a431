-- Every report that was the current one, with the time span in which it was.
WITH in_force AS (
    SELECT * FROM district_rates
    QUALIFY row_number() OVER (PARTITION BY district_id, year, reported_at ORDER BY record_id DESC) = 1
)
SELECT district_id, year, row_number() OVER (PARTITION BY district_id, year ORDER BY reported_at) AS version,
       reported_at AS valid_from, lead(reported_at) OVER (PARTITION BY district_id, year ORDER BY reported_at) AS valid_to,
       record_id, state_code, district_name, murder, assault, urban_pop, rape, source
FROM in_force
