-- Errors against the same-day forecast.
-- uses: forecast_runs
WITH readings AS (
    SELECT * FROM forecast_runs UNPIVOT (reading FOR measure IN (temperature, feels_like, humidity, wind, rain, cloud))
), misses AS (
    SELECT a.lead_days, measure, a.reading - z.reading AS miss
    FROM readings a JOIN readings z USING (site_id, ts, measure)
    WHERE a.lead_days >= 1 AND z.lead_days = 0
)
SELECT lead_days, measure, count(*) AS pair_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY ALL
