-- One row per record_id: exact resends removed.
SELECT DISTINCT record_id, state_code, district_id, district_name, year, murder, assault, urban_pop, rape, reported_at, source
FROM district_rates
