-- The hourly table after only the accepted responses are loaded.
-- uses: accepted_forecasts, forecast_last_positions
-- like: weather_refresh with accepted_forecasts for forecast_validation
