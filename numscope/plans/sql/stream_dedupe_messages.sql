-- Each request once, as first delivered.
WITH msgs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) AS rn FROM rate_stream
    ) AS ranked WHERE rn = 1
)
SELECT msg_id, model_id, district_id, district_name, murder, assault, urban_pop, rape, event_time, arrival_time FROM msgs
