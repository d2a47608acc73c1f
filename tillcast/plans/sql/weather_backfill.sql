-- The newest accepted forecast of each hour.
-- uses: forecast_fetch, forecast_hours
SELECT site_id, ts, run_date, count(DISTINCT run_date) OVER (PARTITION BY site_id, ts) AS versions,
       temperature, feels_like, humidity, weather_condition, weather_description, wind, rain, cloud
FROM forecast_hours SEMI JOIN forecast_fetch USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY run_date DESC, position DESC) = 1
