-- Daily (UTC) count and feature means of valid requests.
WITH msgs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) AS rn FROM rate_stream
    ) AS ranked WHERE rn = 1
)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS day, count(*) AS n,
       avg(murder) AS mean_murder, avg(assault) AS mean_assault, avg(urban_pop) AS mean_urban_pop, avg(rape) AS mean_rape
FROM msgs WHERE murder IS NOT NULL AND assault IS NOT NULL AND urban_pop IS NOT NULL AND rape IS NOT NULL
      AND NOT isnan(murder) AND NOT isnan(rape)
      AND murder >= 0 AND assault >= 0 AND urban_pop >= 0 AND rape >= 0 AND urban_pop <= 100
GROUP BY day
