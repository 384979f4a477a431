-- Requests that first arrived more than an hour after they were made.
WITH msgs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) AS rn FROM rate_stream
    ) AS ranked WHERE rn = 1
),
l AS (SELECT msg_id, event_time, arrival_time, CAST(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds FROM msgs)
SELECT * FROM l WHERE lateness_seconds > 3600
