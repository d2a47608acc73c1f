-- The decoded hours of every good response.
-- uses: forecast_positions
SELECT fetch_id, position, site_id, run_date, ts, temperature, feels_like, humidity,
       coalesce(weather_condition, 'Unknown') AS weather_condition,
       coalesce(weather_description, 'Tidak Diketahui') AS weather_description, wind, rain, cloud
FROM forecast_positions LEFT JOIN weather_codes USING (weather_code)
