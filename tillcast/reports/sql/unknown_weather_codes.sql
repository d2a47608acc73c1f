-- The codes that the lookup lacks.
-- uses: forecast_positions
SELECT weather_code, count(*) AS hour_count, count(DISTINCT site_id) AS site_count,
       count(*) FILTER (rain > 0) AS wet_hours, avg(rain) AS avg_rain,
       count(*) / (SELECT count(*) FROM forecast_positions) AS hour_share
FROM forecast_positions ANTI JOIN weather_codes USING (weather_code)
WHERE weather_code IS NOT NULL
GROUP BY weather_code
